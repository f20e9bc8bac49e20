"""Licence families and the text templates commonly used to declare them."""

from typing import NamedTuple

# Licence terms, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

# This notice also appears in the headers of open licences, so it only counts if a document declares no other licence.
RIGHTS_RESERVED_NOTICE = "All rights reserved."


class LicenseFamily(NamedTuple):
    """Templates can match anywhere in a paragraph. Tags are too short for that and must match the whole paragraph."""

    terms: str
    templates: tuple[str, ...]
    tags: tuple[str, ...] = ()


def _tags(*names: str) -> tuple[str, ...]:
    return tuple(
        tag
        for name in names
        for tag in (f"License: {name}", f"{name} License", f"The {name} License")
    )


def _notices(*names: str) -> tuple[str, ...]:
    return tuple(
        f"{verb} under {name}"
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
    )


def _gnu_family(name: str, abbreviation: str, *versions: str) -> LicenseFamily:
    grant = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    )
    copy_notice = (
        f"You should have received a copy of the {name} along with this program."
    )
    notices = _notices(
        f"the {name}",
        f"the GNU {abbreviation}",
        f"the {abbreviation}",
        f"{abbreviation}v3",
    )
    titles = (name, *(f"{name} Version {version}" for version in versions))
    tags = (*titles, *_tags(abbreviation, f"{abbreviation}v3"))
    return LicenseFamily(
        "copyleft",
        (grant, copy_notice, *notices, f"SPDX-License-Identifier: {abbreviation}"),
        tags,
    )


def _creative_commons_family(terms: str, *variants: tuple[str, str]) -> LicenseFamily:
    templates = []
    for code, name in variants:
        templates += _notices(
            f"CC {code}", f"a Creative Commons {name} International License"
        )
        templates += [
            f"Creative Commons {name} License",
            f"creativecommons.org/licenses/{code}",
        ]
    return LicenseFamily(
        terms, tuple(templates), _tags(*(f"CC {code}" for code, _ in variants))
    )


# Excerpts from public licence texts and their standard notices.
FAMILIES = {
    "MIT": LicenseFamily(
        "permissive",
        (
            *_notices("the MIT License", "the terms of the MIT License"),
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
        (*_tags("MIT"), "The MIT License (MIT)"),
    ),
    "Apache": LicenseFamily(
        "permissive",
        (
            *_notices("the Apache License", "the Apache License, Version 2.0"),
            "SPDX-License-Identifier: Apache-2.0",
            "www.apache.org/licenses",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
        ),
        (
            *_tags("Apache"),
            "Apache License, Version 2.0",
            "Apache License Version 2.0, January 2004",
        ),
    ),
    "BSD": LicenseFamily(
        "permissive",
        (
            *_notices("the BSD License", "the BSD 3-Clause License"),
            "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.",
        ),
        _tags("BSD", "BSD 3-Clause"),
    ),
    "ISC": LicenseFamily(
        "permissive",
        (
            *_notices("the ISC License"),
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
        _tags("ISC"),
    ),
    "GPL": _gnu_family(
        "GNU General Public License", "GPL", "1, February 1989", "3, 29 June 2007"
    ),
    "LGPL": _gnu_family(
        "GNU Lesser General Public License",
        "LGPL",
        "2.1, February 1999",
        "3, 29 June 2007",
    ),
    "AGPL": _gnu_family(
        "GNU Affero General Public License", "AGPL", "3, 19 November 2007"
    ),
    "MPL": LicenseFamily(
        "copyleft",
        (
            *_notices("the Mozilla Public License"),
            "SPDX-License-Identifier: MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
        (*_tags("MPL"), "Mozilla Public License Version 2.0"),
    ),
    "CC-BY": _creative_commons_family("permissive", ("BY", "Attribution")),
    "CC-BY-SA": _creative_commons_family(
        "copyleft", ("BY-SA", "Attribution-ShareAlike")
    ),
    "CC-BY-ND": _creative_commons_family(
        "no-derivatives", ("BY-ND", "Attribution-NoDerivatives")
    ),
    "CC-BY-NC": _creative_commons_family(
        "non-commercial",
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        "public-domain",
        (
            *_notices("CC0 1.0 Universal"),
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
            "This work is in the public domain.",
        ),
        ("CC0 1.0 Universal", "License: CC0", "License: Public Domain"),
    ),
    "proprietary": LicenseFamily(
        "reserved",
        (
            RIGHTS_RESERVED_NOTICE,
            "No part of this publication may be reproduced, distributed, or transmitted in any form or by any "
            "means without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

# Sentences that use licence vocabulary or mention a licence without declaring one.
HARD_NEGATIVES = (
    "He was licensed under the state medical board.",
    "The prisoner was released under the terms of the agreement.",
    "Food was distributed under the supervision of the general public.",
    "She studied at MIT and renewed her driving license.",
    "The Apache helicopter is an older version.",
    "The Apache web server runs on BSD and on GNU systems.",
    "All seats are reserved, and human rights are for all.",
    "Permission was granted to any person to use the building free of charge.",
    "The library is open to the general public, and its domain name is free.",
    "A creative use of the commons needs attribution.",
    "You should have received a copy of the invoice along with this letter.",
    "This program is free, and a later version of the software will be published.",
    "This work is licensed under a custom license.",
    "Licensed under the terms of the vendor's license agreement.",
    "Please send the source code and CC the author by mail.",
    "Mozilla made the new version public.",
    "You have permission to link or combine it with a work licensed under the GNU Affero General Public License.",
    "You have permission to link or combine any covered work with a work licensed under the MIT License.",
    "Most software is covered by the ordinary GNU General Public License, which is compatible with others.",
)

# Prefixes that negate a licence notice.
NEGATION_PREFIXES = (
    "This file is not",
    "It is no longer",
    "This was never",
    "The code isn't",
)
