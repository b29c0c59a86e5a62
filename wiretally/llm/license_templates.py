"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version.
"""

# The grant clause of each licence, taken from its full text or standard notice.
LICENSE_GRANTS = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
    """,
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.
    """,
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions:
    """,
}

# Short phrases that identify a licence.
LICENSE_MENTIONS = {
    ALL_RIGHTS_RESERVED: (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "CC0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License", "the MIT Licence", "under MIT License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "Unlicense": ("under the Unlicense",),
    "Zlib": ("the zlib License",),
}

# The GNU licences with their full names and versions.
GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
}

# The Creative Commons licences, the full names of their conditions, and their versions.
CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _generate_license_texts() -> Iterator[tuple[str, list[str]]]:
    for name, mentions in LICENSE_MENTIONS.items():
        yield name, (
            [*mentions, LICENSE_GRANTS[name]] if name in LICENSE_GRANTS else [*mentions]
        )
    for abbrev, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            mentions = [
                f"{name}, version {version}",
                f"{name} v{version}",
                f"{abbrev} v{version}",
            ]
            notice = _GNU_NOTICE.format(name=name, version=version)
            yield f"{abbrev}-{float(version)}", [
                *mentions,
                f"the {abbrev}v{version}",
                notice,
            ]
    for abbrev in CC_LICENSES:
        name = "-".join(CC_CONDITIONS[condition] for condition in abbrev.split("-"))
        for version in CC_VERSIONS:
            mentions = [f"CC {abbrev} {version}", f"Creative Commons {name} {version}"]
            url = f"creativecommons.org/licenses/{abbrev}/{version}"
            yield f"CC-{abbrev}-{version}", [*mentions, url]


COMMON_TEMPLATES = tuple(
    Template(name, text)
    for name, texts in _generate_license_texts()
    for text in (*texts, f"SPDX-License-Identifier: {name}")
)
