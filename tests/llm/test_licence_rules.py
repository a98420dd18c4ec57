"""Licence sentences and rules on small texts."""

from tests.llm.corpus import ODD, documents
from thermohub.llm.licence_rules import RULES, SENTENCES, scan_licences

GPL = """
This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.
"""
WARRANTY = """
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
MPL = """
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
APACHE = """
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""


def scanned(spark, texts):
    rows = scan_licences(documents(spark, list(enumerate(texts)))).collect()
    return [r.licences for r in sorted(rows, key=lambda r: r.doc_id)]


def test_every_rule_is_found_in_its_own_sentences(spark):
    texts = [". ".join(SENTENCES[part] for part in parts) + "." for _, parts in RULES]
    for (licence, _), found in zip(RULES, scanned(spark, texts), strict=True):
        assert licence in found


def test_notices_as_they_stand_in_source_files(spark):
    gpl3, gpl2 = GPL.format(":", ",", 3), GPL.format(";", ";", 2)
    notices = {
        gpl3 + WARRANTY: "GPL-3.0-or-later",
        gpl2 + WARRANTY: "GPL-2.0-or-later",
        GPL.format(";", ";", 3) + WARRANTY: "GPL-3.0-or-later",
        GPL.format(";", ",", 2) + WARRANTY: "GPL-2.0-or-later",
        gpl3: "GPL-3.0-or-later",
        gpl2: "GPL-2.0-or-later",
        MPL: "MPL-2.0",
        APACHE: "Apache-2.0",
    }
    commented = ["\n".join(f" * {line}".rstrip() for line in notice.splitlines()) for notice in notices]
    assert scanned(spark, [*notices, *commented]) == [[name] for name in notices.values()] * 2


def test_odd_rows_have_no_licence(spark):
    rows = scan_licences(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD) and all(r.licences == [] and r.sentence_ids == [] for r in rows)
    assert scan_licences(documents(spark, [])).count() == 0


def test_talk_about_licences_is_not_a_licence(spark):
    assert scanned(spark, ["We lost the license. A copyright question came up."]) == [[]]


def test_rights_reserved_beside_another_licence_are_not_proprietary(spark):
    bsd = """Copyright (c) 2020, A. Writer. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
    assert scanned(spark, [bsd, "All rights reserved."]) == [["BSD-2-Clause"], ["Proprietary"]]


def test_further_notices(spark):
    lesser = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    affero = GPL.replace("General", "Affero General").format(":", ",", 3)
    texts = [
        lesser, affero, "// SPDX-License-Identifier: MIT\nint main;", "SPDX-License-Identifier: GPL-2.0-only",
        "Some text.\nThis work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution 4.0 International License", "This is free and unencumbered software released into the public domain.",
    ]
    assert scanned(spark, texts) == [
        ["LGPL-2.1-or-later"], ["AGPL-3.0-or-later"], ["MIT"], ["GPL-2.0-only"], ["CC-BY-SA-4.0"], ["CC-BY-4.0"], ["Unlicense"],
    ]
