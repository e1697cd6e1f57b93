"""Default licence templates by SPDX identifier: short notices generated from licence names, and standard texts."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text used to identify a licence.

    Notices for different licences may differ only in name or version, so a passage must contain all the ``required``
    words to match. A ``fallback`` template applies only when no other template matches the file.
    """

    license: str
    text: str
    required: str = ""
    fallback: bool = False


# Creative Commons condition codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Common names for each licence, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-1.0": ["Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"Creative Commons {conditions} {version}",
            f"Creative Commons {conditions} {version} {jurisdiction} License",
        ]
        for code, conditions in _CREATIVE_COMMONS.items()
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    },
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero public domain dedication"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU LGPL v2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "PSF-2.0": ["Python Software Foundation License, Version 2"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
_NOTICE_FORMATS = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "Available under the {}",
    "Distributed under the terms of the {}",
)

# Standard headers and opening clauses, as specified by the licences themselves.
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} Public License as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version."""
_GNU_LICENSES = (
    ("AGPL-3.0", "program", "Affero General", "3", "19 November 2007"),
    ("GPL-2.0", "program", "General", "2", "June 1991"),
    ("GPL-3.0", "program", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "library", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "library", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "library", "Lesser General", "3", "29 June 2007"),
)
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {}
    This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_LICENSE_TEXT_TEMPLATES = (
    LicenseTemplate(
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Apache 2.0",
    ),
    LicenseTemplate(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache 2.0",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS.format("")),
    LicenseTemplate("BSD-3-Clause", _BSD_TERMS.format(_BSD_ENDORSEMENT)),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
        "Mozilla 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "Zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions:""",
    ),
)

# Passages in the GPL, AGPL, MPL and EPL that reference other licences without granting them.
CITATIONS = (
    "combine any covered work with a work licensed under version 3 of the GNU Affero General Public License",
    "combine any covered work with a work licensed under version 3 of the GNU General Public License",
    "Corresponding Source for any work covered by version 3 of the GNU General Public License",
    "with which it is combined will remain governed by version 3 of the GNU General Public License",
    """means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1,
    the GNU Affero General Public License, Version 3.0""",
    "means either the GNU General Public License, Version 2.0",
)

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, fmt.format(name), name)
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for fmt in _NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id in _LICENSE_NAMES
    ),
    *_LICENSE_TEXT_TEMPLATES,
    *(
        LicenseTemplate(
            spdx_id,
            text.format(work=work, name=name, version=version, date=date),
            f"{name} {version}",
        )
        for spdx_id, work, name, version, date in _GNU_LICENSES
        for text in (_GNU_HEADER, "GNU {name} Public License Version {version}, {date}")
    ),
    LicenseTemplate(
        "LicenseRef-Proprietary",
        "All rights reserved.",
        "rights reserved",
        fallback=True,
    ),
)
