"""Feature table schema, with each column's name in tables, CSV exports and JSON requests."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. `coded` marks a categorical column, whose codes are counted separately in drift checks."""

    name: str
    header: str
    json_name: str
    data_type: str = "int"
    coded: bool = False

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"Column name {self.name!r} must be a plain identifier")
        if self.data_type not in ("int", "double"):
            raise ValueError(
                f"Column {self.name} must be int or double, not {self.data_type}"
            )


@dataclass(frozen=True)
class FeatureSpec:
    """The features in model input order, the binary label and the row key."""

    features: tuple[Field, ...]
    label: Field
    key: str = "customer_id"
    key_header: str = "Customer ID"

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.features]

    @property
    def json_names(self) -> list[str]:
        return [field.json_name for field in self.features]

    @property
    def coded_names(self) -> list[str]:
        return [field.name for field in self.features if field.coded]

    @property
    def numeric_names(self) -> list[str]:
        return [field.name for field in self.features if not field.coded]

    @property
    def fields(self) -> tuple[Field, ...]:
        """The feature fields followed by the label."""
        return (*self.features, self.label)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def features_ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.features)

    @property
    def columns_ddl(self) -> str:
        return f"{self.features_ddl}, {self.label.name} {self.label.data_type}"


# Telecom churn columns in model input order: column name, CSV header, JSON name.
# The double spaces in three of the headers are intentional and match the exports.
CHURN = FeatureSpec(
    features=(
        Field("call_failure", "Call  Failure", "Call_Failure"),
        Field("complains", "Complains", "Complains", coded=True),
        Field("subscription_length", "Subscription  Length", "Subscription_Length"),
        Field("charge_amount", "Charge  Amount", "Charge_Amount"),
        Field("seconds_of_use", "Seconds of Use", "Seconds_of_Use"),
        Field("frequency_of_use", "Frequency of use", "Frequency_of_use"),
        Field("frequency_of_sms", "Frequency of SMS", "Frequency_of_SMS"),
        Field(
            "distinct_called_numbers",
            "Distinct Called Numbers",
            "Distinct_Called_Numbers",
        ),
        Field("age_group", "Age Group", "Age_Group", coded=True),
        Field("tariff_plan", "Tariff Plan", "Tariff_Plan", coded=True),
        Field("status", "Status", "Status", coded=True),
        Field("age", "Age", "Age"),
        Field("customer_value", "Customer Value", "Customer_Value", data_type="double"),
    ),
    label=Field("churn", "Churn", "Churn"),
)

# Categorical features used to group customers in segment reports.
SEGMENT_COLUMNS = ("tariff_plan", "age_group")
