"""Templates for common license texts and notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text variant. Matches must include the ``required`` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


# Published license texts and standard headers.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""
_GNU_FAMILY = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_FAMILY = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _build_gnu_templates(
    name: str, variant: str, version: str
) -> list[LicenseTemplate]:
    title = f"GNU {variant} General Public License"
    notices = (
        _GNU.format(title=title, version=version),
        f"Licensed under the {title}, version {version}",
    )
    return [LicenseTemplate(name, text, f"GNU {variant} {version}") for text in notices]


def _build_creative_commons_templates(
    terms: str, version: str
) -> list[LicenseTemplate]:
    titles = (
        f"CC {terms} {version}",
        f"Creative Commons {' '.join(map(_CC_TERMS.get, terms.split('-')))} {version}",
    )
    return [
        LicenseTemplate(f"CC-{terms}-{version}", f"Licensed under {title}", title)
        for title in titles
    ]


COMMON_LICENSES = (
    LicenseTemplate("MIT", _MIT),
    *(
        LicenseTemplate("MIT", f"{verb} under the MIT License", "MIT")
        for verb in ("Licensed", "Released")
    ),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE),
    *(template for spec in _GNU_FAMILY for template in _build_gnu_templates(*spec)),
    *(
        template
        for terms in _CC_FAMILY
        for version in ("3.0", "4.0")
        for template in _build_creative_commons_templates(terms, version)
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
