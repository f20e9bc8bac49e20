import random
import re
import unicodedata
from collections import Counter, defaultdict

from stayscope.llm import queries, queries_sql
from stayscope.llm.line_frequency import LineLimits, remove_frequent_lines
from stayscope.llm.text_measures import add_text_metrics
from tests.helpers import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    read_stored_documents,
)


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_query_matches_reference_sql(spark, generated_data):
    assert_matches_sql(
        queries.quality_filter_results(spark, generated_data),
        generated_data,
        queries_sql.QUALITY_FILTER_RESULTS,
    )


def reference_filter_results(
    docs: list[dict], limits: LineLimits = LineLimits()
) -> dict[int, tuple]:
    def get_line_keys_and_lengths(doc: dict) -> list[tuple]:
        lines = [
            line
            for line in (doc["text"] or "").split("\n")
            if any(map(str.isalpha, line))
        ]
        normalized_lines = (
            "".join(char for char in line if unicodedata.category(char)[0] in "LM")
            for line in lines
        )
        return [
            ((doc["source"], key.lower()), len(line))
            for key, line in zip(normalized_lines, lines)
        ]

    lines_by_doc = {doc["doc_id"]: get_line_keys_and_lengths(doc) for doc in docs}
    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    for doc in docs:
        for key, _ in lines_by_doc[doc["doc_id"]]:
            texts_by_host[doc["source"]].add(doc["text"])
            texts_by_line[key].add(doc["text"])

    def is_frequent(key: tuple) -> bool:
        n_docs = len(texts_by_line[key])
        return n_docs > limits.max_documents or (
            n_docs >= limits.min_documents
            and n_docs > limits.max_share * len(texts_by_host[key[0]])
        )

    results = {}
    for doc in docs:
        text = doc["text"] or ""
        removed_lengths = [
            length for key, length in lines_by_doc[doc["doc_id"]] if is_frequent(key)
        ]
        is_too_short = removed_lengths and len(text) - sum(removed_lengths) < max(
            limits.min_chars, limits.min_kept_share * len(text)
        )
        results[doc["doc_id"]] = (
            len(removed_lengths),
            sum(removed_lengths),
            not is_too_short and not reference_metrics(text)[-1],
        )
    return results


def test_removed_lines_and_filter_results_match_reference(spark, generated_data):
    rows = collect_rows(queries.quality_filter_results(spark, generated_data))
    actual = {
        row["doc_id"]: (row["n_removed_lines"], row["removed_chars"], row["kept"])
        for row in rows
    }
    assert actual == reference_filter_results(read_stored_documents(generated_data))
    assert any(n_removed for n_removed, _, _ in actual.values())


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "😀",
        "#",
        "<|",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(250)] + [
        "x y z " * 50_000,
        "a a a",
        "a a a a",
    ]
    metric_rows = collect_rows(
        add_text_metrics(
            create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
        )
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    for row in metric_rows:
        assert tuple(row[name] for name in metric_columns) == reference_metrics(
            row["text"] or ""
        )
    assert_extra_columns_preserved(metric_rows)


def test_removes_only_lines_frequent_across_distinct_documents_per_host(
    spark, either_join
):
    rows = [
        (n, f"{generate_text(n, 40)}\n\nCopyright 20{n}, ACME!\n---", "en", "shop")
        for n in range(10, 16)
    ]
    rows += [
        (20, "copyright acme\nshort", "en", "shop"),
        (21, "copyright acme\nshort", "en", "blog"),
    ]
    rows += [
        (n, f"{generate_text(n, 40)}\nno host here", "en", None) for n in range(30, 36)
    ]
    rows += [(n, "one page\nmirrored often", "en", "mirror") for n in range(100, 200)]
    result = collect_rows(
        remove_frequent_lines(create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]))
    )
    assert len(result) == len(rows) + len(EDGE_CASE_ROWS)
    for row in result:
        doc_id = row["doc_id"] or 0
        if 10 <= doc_id < 16:
            assert (row["clean_text"], row["removed_chars"]) == (
                f"{generate_text(doc_id, 40)}\n\n---",
                21,
            )
        elif 30 <= doc_id < 36:
            assert row["clean_text"] == generate_text(doc_id, 40)
        elif doc_id != 20:
            assert (row["clean_text"], row["n_removed_lines"]) == (row["text"] or "", 0)
    assert [
        (row["doc_id"], row["clean_text"]) for row in result if row["depleted"]
    ] == [(20, "short")]
    assert_extra_columns_preserved(result)


def test_removes_line_only_when_frequency_exceeds_threshold(spark):
    rows = [
        (
            n,
            generate_text(n, 5) + "\nthree" * (n < 3) + "\nfour" * (n < 4),
            "en",
            "host",
        )
        for n in range(10)
    ]
    limits = LineLimits(max_documents=3, max_share=1.0)
    combined_text = "".join(
        row["clean_text"]
        for row in collect_rows(
            remove_frequent_lines(create_documents_df(spark, rows), limits)
        )
    )
    assert (combined_text.count("\nthree"), combined_text.count("\nfour")) == (3, 0)


def test_empty_input_returns_empty_output(spark):
    assert remove_frequent_lines(
        add_text_metrics(create_documents_df(spark, []))
    ).isEmpty()
