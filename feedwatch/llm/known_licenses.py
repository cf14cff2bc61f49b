"""Reference texts for common short licences and common forms of licence notice."""

from collections import Counter
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat_ws, explode, lit, split

from feedwatch.llm.steps import constant_table

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
_GNU_HEADER = """\
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
_MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Each entry is (SPDX identifier without the version, full licence name, versions in use).
_GNU = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_VERSIONED = (
    *_GNU,
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("2.0",)),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("4.0",)),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("4.0",),
    ),
)
_UNVERSIONED = (
    "MIT",
    "ISC",
    "0BSD",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "Zlib",
    "Unlicense",
)

# A notice consists of one phrase from each group, followed by a licence name and an ending.
_NOTICE_OPENINGS = (
    (
        "",
        "This work is",
        "This file is",
        "This software is",
        "This project is",
        "Text is",
    ),
    ("licensed", "released", "distributed", "published", "available"),
    ("under", "under the", "under the terms of the"),
)
_NOTICE_ENDINGS = ("", "License", "International License")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table of ``license`` (SPDX ID) and ``text``, about 12,000 rows."""
    schema = "license string, text string"
    openings = ["SPDX-License-Identifier:", *map(" ".join, product(*_NOTICE_OPENINGS))]
    notices = (
        constant_table(spark, _license_names(), schema)
        .withColumn("opening", explode(split(lit("\n".join(openings)), "\n")))
        .withColumn("ending", explode(lit(list(_NOTICE_ENDINGS))))
        .select("license", concat_ws(" ", "opening", "text", "ending").alias("text"))
    )
    return broadcast(
        constant_table(spark, _license_texts(), schema).unionByName(notices)
    )


def full_texts() -> dict[str, str]:
    """Return the licences short enough to be quoted in full, keyed by SPDX identifier."""
    return {
        "MIT": _MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    }


def _license_texts() -> list[tuple[str, str]]:
    """Return full texts with common titles, headers, and first paragraphs unique to a licence."""
    texts = [*full_texts().items(), ("Apache-2.0", _APACHE_HEADER)]
    grants = [(name, text.split("\n\n")[0]) for name, text in texts]
    grant_counts = Counter(grant for _, grant in grants)
    return [
        *(
            (name, f"{title}\n{text}")
            for name, text in texts
            for title in (
                "",
                f"{name} License",
                f"The {name} License",
                f"The {name} License {name}",
            )
        ),
        *((name, grant) for name, grant in grants if grant_counts[grant] == 1),
        *(
            (
                f"{base_id}-{version}-or-later",
                _GNU_HEADER.format(work=work, name=name, version=version),
            )
            for base_id, name, versions in _GNU
            for version, work in product(versions, ("program", "library", "file"))
        ),
        ("MPL-2.0", _MOZILLA_HEADER),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]


def _license_names() -> list[tuple[str, str]]:
    return [(name, name) for name in _UNVERSIONED] + [
        (f"{base_id}-{version}", f"{alias} {version}")
        for base_id, name, versions in _VERSIONED
        for version, alias in product(versions, (base_id, name))
    ]
