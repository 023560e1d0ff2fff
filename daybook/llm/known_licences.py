"""Built-in catalogue of licence texts and notices, keyed by SPDX identifier."""

from itertools import product

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
the License for the specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Full licence texts and their standard file headers.
LICENCE_TEXTS = (
    ("0BSD", _ISC_GRANT, _ISC_DISCLAIMER),
    (
        "AGPL-3.0-or-later",
        _GNU_HEADER.format(name="Affero General Public License", version=3),
    ),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", _APACHE_HEADER, _APACHE_DISCLAIMER),
    ("BSD-2-Clause", _BSD_TERMS, _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TERMS, _BSD_THIRD_CLAUSE, _BSD_DISCLAIMER),
    ("GPL-2.0-or-later", _GNU_HEADER.format(name="General Public License", version=2)),
    ("GPL-3.0-or-later", _GNU_HEADER.format(name="General Public License", version=3)),
    ("ISC", _ISC_GRANT, _ISC_CONDITION),
    ("ISC", _ISC_GRANT, _ISC_CONDITION, _ISC_DISCLAIMER),
    (
        "LGPL-3.0-or-later",
        _GNU_HEADER.format(name="Lesser General Public License", version=3),
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT, _MIT_TERMS),
    ("MPL-2.0", _MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Maps each licence family to the aliases and versions that may appear in a notice.
LICENCE_NAMES = {
    "AGPL": (("AGPL", "GNU AGPL", "GNU Affero General Public License"), ("3.0",)),
    "Apache": (("Apache", "Apache License", "Apache Software License"), ("2.0",)),
    "BSD-2-Clause": (("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"), ()),
    "BSD-3-Clause": (("BSD 3-Clause", "3-Clause BSD", "New BSD"), ()),
    "CC0": (("CC0", "Creative Commons Zero"), ("1.0",)),
    "GPL": (("GPL", "GNU GPL", "GNU General Public License"), ("2.0", "3.0")),
    "ISC": (("ISC",), ()),
    "LGPL": (("LGPL", "GNU LGPL", "GNU Lesser General Public License"), ("2.1", "3.0")),
    "MIT": (("MIT",), ()),
    "MPL": (("MPL", "Mozilla Public License"), ("2.0",)),
}

# Maps Creative Commons licence abbreviations to their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Precomputed ``licences.text_digest`` of each long licence as published and, if it has a "how to apply"
# appendix, of the text up to "END OF TERMS AND CONDITIONS". Regenerate these whenever canonicalization changes.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": [
        "74d0299f6692ca1a48891581c6c67838",
        "84caea37d2b41cbb408f76a4cb2218e0",
    ],
    "Artistic-1.0-Perl": ["b8b87963911187944467292dc182996a"],
    "CC0-1.0": ["edad7a31b734b554ea54e2814020c947"],
    "GFDL-1.2": ["9a12690921a1f6a970a9df1b304c38f7"],
    "GFDL-1.3": ["5700b11631db47ceb189e205eef773d7"],
    "GPL-1.0": ["3c39969eb5a59a1dbd4be2a54fda423d", "91034a22568b07b9815c3d9a98f5bd08"],
    "GPL-2.0": ["95142bbae97e145b405486c7b6e5d0d5", "31fe2a3809f1f75e20d78cbef5ffd374"],
    "GPL-3.0": ["a5351fee776ec1a5395dd61e7e639efd", "1ad469c7d9f585d1450daf7ec9ed2909"],
    "LGPL-2.0": [
        "9e6292415895d3c2c274806b38479a17",
        "c8ada26cadd39a8522e807e248639608",
    ],
    "LGPL-2.1": [
        "2d039f802e186646133628d00c37c696",
        "0d0ba81e9e03990ae583fb6b00bb20be",
    ],
    "LGPL-3.0": ["ae3cf1050e6eb3fb7fc52675229e6ba9"],
    "MPL-1.1": ["0c5ce0e073f81877f8ae6405e24849f0"],
    "MPL-2.0": ["5e1655d0d53f14227a3c017d3944b96f"],
}

# A one-line notice has the form "<subject> <verb> <preposition> <name>" or "<label> <name>".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "This article is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available", "published")
NOTICE_PREPOSITIONS = ("under", "under the terms of")
NOTICE_LABELS = ("License:", "SPDX-License-Identifier:")


def known_licences() -> list[tuple[str, str]]:
    """Return an (identifier, text) pair for every built-in licence text and notice."""
    prefixes = [
        *map(" ".join, product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_PREPOSITIONS)),
        *NOTICE_LABELS,
    ]
    notices = [
        (licence, f"{prefix} {name} {suffix}")
        for (licence, name), prefix, suffix in product(
            _build_name_variants(), prefixes, ("", "License")
        )
    ]
    return [(licence, "\n".join(parts)) for licence, *parts in LICENCE_TEXTS] + notices


def _build_name_variants() -> list[tuple[str, str]]:
    variants = []
    for family, (aliases, versions) in LICENCE_NAMES.items():
        versioned = [
            (f"{family}-{version}", f"{name} {version}")
            for name, version in product(aliases, versions)
        ]
        variants += versioned or [(family, name) for name in aliases]
    for (short_name, long_name), version in product(
        CREATIVE_COMMONS.items(), ("3.0", "4.0")
    ):
        full_name = f"Creative Commons {long_name} {version}"
        variants += [
            (f"CC-{short_name}-{version}", name)
            for name in (
                f"CC {short_name} {version}",
                full_name,
                f"{full_name} International",
            )
        ]
    return variants
