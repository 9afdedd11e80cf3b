"""Tests for detecting license notices by their sentences and sentence order. All copyright holders are fictional."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows
from tillmart.llm.licenses import Catalogue, Rule, scan_licenses

GRANT = """ * Copyright (c) 2020 Some Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
ADVERTISING = " * 3. All advertising materials mentioning features or use of this software must display this.\n"
ENDORSEMENT = " * 4. No name may be used to endorse or promote products derived from this software.\n"
AS_IS = ' * THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.\n'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "

NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "# LICENCED UNDER THE\n# APACHE LICENCE, VERSION 2.0": ["Apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "You can modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
    "Foundation; either version 2.1 of the License, or (at your option) any later version.": [
        "LGPL-2.1-or-later"
    ],
    "Distributed under the AGPLv3.": ["AGPL-3.0-only"],
    "Released under the GPL.": ["LicenseRef-GPL"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Text is available under CC BY-SA.": ["LicenseRef-CC-BY-SA"],
    "This work is dedicated to the public domain.": ["LicenseRef-Public-Domain"],
    "This code is in the public domain.": ["LicenseRef-Public-Domain"],
    "Tous droits réservés.": ["LicenseRef-All-Rights-Reserved"],
    "Copyright 2020 Some Holder. All rights reserved. Licensed under the MIT license.": [
        "MIT"
    ],
    GRANT + SOURCE + BINARY + AS_IS: ["BSD-2-Clause"],
    GRANT + SOURCE + BINARY + ENDORSEMENT + AS_IS: ["BSD-3-Clause"],
    GRANT + SOURCE + BINARY + ADVERTISING + ENDORSEMENT + AS_IS: ["BSD-4-Clause"],
    GRANT + BINARY + SOURCE + AS_IS: ["LicenseRef-All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    MIT_GRANT + MIT_NOTICE + "It shall be used on Sundays only. " + AS_IS: [],
    "This is not licensed under the MIT License.": [],
    "They studied at MIT, compared the GPL with the Apache License 2.0, and lost a driving license.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [
        f"{prose(i, 30)}\n{notice}\n{prose(-i, 30)}" for i, notice in enumerate(NOTICES)
    ]
    return collect_by_id(
        scan_licenses(create_documents_df(spark, texts).repartition(1))
    )


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_detects_license_notices(scanned, number):
    assert scanned[number].licenses == list(NOTICES.values())[number], scanned[
        number
    ].sentences


def test_selects_most_restrictive_license_in_long_text(spark):
    text = f"Released under the MIT License. {prose(1, 50_000)}. Ask for permission. Licensed under CC BY-ND 4.0"
    expected_licenses = ["CC-BY-ND-4.0", "MIT"]
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, [text]))) == [
        (0, "CC-BY-ND-4.0", "restricted", expected_licenses, "MIT - ? CC-BY-ND-4.0")
    ]


def test_edge_case_rows_have_no_license_and_scan_does_not_shuffle(spark):
    result_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
        )
    )
    assert collect_sorted_rows(result_df) == [(None, None, None, [], "")] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_supports_custom_catalogue(spark):
    sentences = {"internal": "for staff only", "secret": "do not share with non staff"}
    catalogue = Catalogue(
        sentences, [Rule("internal secret", "LicenseRef-Staff", "proprietary")], "staff"
    )
    result_df = scan_licenses(
        create_documents_df(spark, ["For staff only! Do not share with non-staff."]),
        catalogue,
    )
    assert result_df.first().license == "LicenseRef-Staff"
