"""Text templates for common license declarations."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A phrase of three or more words and the license it declares. Matching ignores case and punctuation."""

    license: str
    text: str


# Common license names keyed by SPDX identifier. Keys for unversioned families are not official SPDX identifiers.
_LICENSE_ALIASES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "GFDL": ["GNU Free Documentation License"],
    "GPL": ["GNU General Public License", "GNU GPL"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "GNU GPL v2",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "GNU GPL v3",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "MIT Licence"],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ],
    "ODbL-1.0": ["Open Database License"],
    "Unlicense": ["Unlicense"],
}

# Creative Commons license terms, their valid combinations, and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# The opening words of standard license texts and file headers.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "All-rights-reserved": "All rights reserved.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may "
    "be used to endorse or promote products derived from this software without specific prior written permission.",
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def standard_templates() -> list[LicenseTemplate]:
    """Build templates for common software and content licenses.

    These cover standard notices, SPDX tags and statements such as "under the MIT License".
    """
    templates = [LicenseTemplate(*notice) for notice in _NOTICES.items()]
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in _CC_VERSIONS:
            identifier = f"CC-{variant}-{version}"
            templates += [
                LicenseTemplate(identifier, identifier),
                LicenseTemplate(identifier, f"Creative Commons {full_name} {version}"),
            ]
    for identifier, aliases in _LICENSE_ALIASES.items():
        templates.append(
            LicenseTemplate(identifier, f"SPDX-License-Identifier: {identifier}")
        )
        templates += [
            LicenseTemplate(identifier, f"{prefix} {name}")
            for name in aliases
            for prefix in ("under the", "terms of the")
        ]
    return templates
