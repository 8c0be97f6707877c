"""Text templates for common licenses and license notices, labeled with SPDX identifiers.

Short licenses are defined inline. Long ones are stored verbatim in ``license_texts``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources


@dataclass(frozen=True)
class Template:
    """One text variant of a license. A match must contain all the distinguishing keywords in ``required``.

    If the text is only the commonly quoted opening of the license, ``omitted`` holds the remainder.
    Notices, which only reference a license, set ``name``. A match must contain it as a contiguous phrase.
    """

    license: str
    required: str
    text: str
    omitted: str = ""
    name: str = ""


MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software."""

MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
    TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE."""

ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""

ISC_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
    PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_2_CLAUSE = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
    DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE."""

APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
    required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
    the specific language governing permissions and limitations under the License."""

MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one"""

GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
    Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
    for any purpose, commercial or non-commercial, and by any means."""

UNLICENSE_DEDICATION = f"""
    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
    copyright interest in the software to the public domain. We make this dedication for the benefit of the public
    at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
    relinquishment in perpetuity of all present and future rights to this software under copyright law.
    {MIT_DISCLAIMER.replace(" OR COPYRIGHT HOLDERS", "")}
    For more information, please refer to https://unlicense.org"""

# The abbreviation, variant keyword and version of each GNU license.
GNU_LICENSES = (
    ("GPL", "", "1"),
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Library", "2"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
)
# Required keywords for each license in ``license_texts``.
LONG_LICENSES = {
    "Apache-2.0": "Contribution Licensor",
    "Artistic-1.0-Perl": "Package Standard",
    "CC0-1.0": "Affirmer Waiver",
    "GFDL-1.2": "Invariant Transparent",
    "GFDL-1.3": "Invariant Multiauthor",
    "GPL-1.0": "Program Foundation",
    "GPL-2.0": "Program patent",
    "GPL-3.0": "Program propagate",
    "LGPL-2.0": "Library Foundation",
    "LGPL-2.1": "Library Lesser",
    "LGPL-3.0": "Combined Minimal",
    "MPL-1.1": "Covered Initial",
    "MPL-2.0": "Covered Secondary",
}
# Creative Commons license terms, their valid combinations, and the supported versions.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("3.0", "4.0")


def _long_license_templates() -> Iterator[Template]:
    license_dir = resources.files(__package__) / "license_texts"
    for spdx_id, required in LONG_LICENSES.items():
        yield Template(
            spdx_id, required, (license_dir / f"{spdx_id}.txt").read_text("utf-8")
        )


def _gnu_templates() -> Iterator[Template]:
    for abbreviation, variant, version in GNU_LICENSES:
        spdx_id = f"{abbreviation}-{float(version)}"
        name = f"GNU {variant} General Public License"
        for text in (
            GNU_NOTICE.format(name=name, version=version),
            f"licensed under the {name}, version {version}",
        ):
            yield Template(spdx_id, f"GNU {variant} {version}", text, name=name)


def _cc_templates() -> Iterator[Template]:
    for terms in CC_LICENSES:
        full_name = "Creative Commons " + "-".join(
            CC_TERMS[term] for term in terms.split("-")
        )
        for version in CC_VERSIONS:
            for name in (f"CC {terms} {version}", f"{full_name} {version}"):
                yield Template(
                    f"CC-{terms}-{version}", name, f"licensed under {name}", name=name
                )


TEMPLATES = (
    Template("MIT", "granted sublicense notice", MIT + MIT_DISCLAIMER),
    Template("MIT", "granted sublicense", MIT, omitted=MIT_DISCLAIMER),
    Template(
        "MIT", "MIT license", "released under the MIT License", name="MIT License"
    ),
    Template("ISC", "fee granted notice as is", ISC + ISC_DISCLAIMER),
    Template("ISC", "fee granted", ISC, omitted=ISC_DISCLAIMER),
    Template("BSD-2-Clause", "retain reproduce", BSD_2_CLAUSE + BSD_DISCLAIMER),
    Template("BSD-2-Clause", "retain reproduce", BSD_2_CLAUSE, omitted=BSD_DISCLAIMER),
    Template(
        "BSD-3-Clause",
        "retain reproduce endorse",
        BSD_2_CLAUSE + BSD_THIRD_CLAUSE + BSD_DISCLAIMER,
    ),
    Template(
        "BSD-3-Clause",
        "retain reproduce endorse",
        BSD_2_CLAUSE + BSD_THIRD_CLAUSE,
        omitted=BSD_DISCLAIMER,
    ),
    Template("Apache-2.0", "Apache 2.0", APACHE_NOTICE, name="Apache License"),
    Template(
        "Apache-2.0",
        "Apache 2.0",
        "licensed under the Apache License, Version 2.0",
        name="Apache License",
    ),
    Template("MPL-2.0", "Mozilla 2.0", MOZILLA_NOTICE, name="Mozilla Public License"),
    Template("Unlicense", "unencumbered", UNLICENSE + UNLICENSE_DEDICATION),
    Template("Unlicense", "unencumbered", UNLICENSE, omitted=UNLICENSE_DEDICATION),
    Template("CC0-1.0", "CC0", "CC0 1.0 Universal", name="CC0 1.0"),
    Template(
        "LicenseRef-all-rights-reserved",
        "rights reserved",
        "All rights reserved",
        name="rights reserved",
    ),
    *_long_license_templates(),
    *_gnu_templates(),
    *_cc_templates(),
)
