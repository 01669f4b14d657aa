"""Known licences: their whole texts, and the notices by which a work names its licence.

Each folder is named by a licence's identifier and has its text in the wordings
that are in use. A further licence needs only a folder of its own. The texts of
a few short licences that share their parts are put together here.
"""

from __future__ import annotations

from importlib import resources

PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so"""

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

SHORT = [
    ("MIT", f"{PERMISSION}, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n\n{WARRANTY}"),
    ("MIT-0", f"{PERMISSION}.\n\n{WARRANTY}"),
    ("ISC", f"Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n\n{ISC_WARRANTY}"),
    ("0BSD", f"Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.\n\n{ISC_WARRANTY}"),
]

END = "END OF TERMS AND CONDITIONS"

# How works call a licence in a sentence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
}
GNU = [("GPL", "", ["1.0", "2.0", "3.0"]), ("LGPL", "Library ", ["2.0"]), ("LGPL", "Lesser ", ["2.1", "3.0"]), ("AGPL", "Affero ", ["3.0"])]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
WORKS = ["work", "program", "software", "project", "library", "file", "code"]

APACHE_TERMS = """you may not use this file except in compliance with the License"""
APACHE_REST = """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
HEADERS = [
    ("Apache-2.0", f'Licensed under the Apache License, Version 2.0 (the "License"); {APACHE_TERMS}'),
    ("Apache-2.0", f'Licensed under the Apache License, Version 2.0 (the "License"); {APACHE_TERMS}. {APACHE_REST}'),
    ("Apache-2.0", f'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); {APACHE_TERMS}'),
    ("Apache-2.0", f"""Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
file to you under the Apache License, Version 2.0 (the "License"); {APACHE_TERMS}"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
]


def license_texts() -> list[tuple[str, str]]:
    """Identifier and text of every known licence; what follows its terms may be missing."""
    found = list(SHORT)
    for folder in sorted((x for x in resources.files(__name__).iterdir() if x.is_dir() and x.name != "__pycache__"), key=lambda x: x.name):
        for text in (file.read_text("utf-8") for file in folder.iterdir()):
            terms, end, _ = text.partition(END)
            found += [(folder.name, text)] + ([(folder.name, terms), (folder.name, terms + end)] if end else [])
    return found


def _gnu_notices() -> list[tuple[str, str]]:
    found = []
    for short, kind, versions in GNU:
        for full in versions:
            name, later = f"{short}-{full}", f"{short}-{full}-or-later"
            for version in {full, full.removesuffix(".0")}:
                title = f"GNU {kind}General Public License"
                for said in (f"{title}, version {version}", f"{title} v{version}", f"{short}v{version}", f"{short} {version}"):
                    found += _sentences(name, said) + _sentences(later, f"{said} or later")
                for work in WORKS:
                    free = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {title}"
                    found += [
                        (later, f"{free} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."),
                        (name, f"{free} as published by the Free Software Foundation; version {version} of the License."),
                        (name, f"{free} as published by the Free Software Foundation, version {version}."),
                        (name, f"{free} version {version} as published by the Free Software Foundation."),
                    ]
    return found


def _sentences(name: str, said: str) -> list[tuple[str, str]]:
    starts = ["Licensed under", "Released under", "Distributed under", *(f"This {work} is {how} under" for work in WORKS for how in ("licensed", "released", "distributed"))]
    return [(name, f"{start} {article}{said}") for start in starts for article in ("", "the ", "a ", "the terms of the ")]


def license_notices() -> list[tuple[str, str]]:
    """Identifier and wording of every known notice: sentences, standard headers and SPDX tags.

    A GNU licence "only" in one version is named by the version alone.
    """
    found = HEADERS + _gnu_notices()
    for name, titles in NAMES.items():
        found += [pair for title in titles for pair in _sentences(name, title)]
    for short, title in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            for said in (f"CC {short} {version}", f"Creative Commons {title} {version} {scope} License", f"Creative Commons {title} {version} License"):
                found += _sentences(f"CC-{short}-{version}", said)
    for tag in resources.files(__name__).joinpath("spdx_ids.txt").read_text("utf-8").split():
        name = tag[:-1] + "-or-later" if tag.endswith("+") else tag.removesuffix("-only")
        found.append((name, f"SPDX-License-Identifier: {tag}"))
    return found
