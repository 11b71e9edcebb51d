"""Notice texts used to train the license classifier and as templates to confirm its detections."""

from __future__ import annotations

UNKNOWN = "unknown"

# Format strings for common license declarations.
NOTICE_FORMATS = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This work is licensed under the {}",
    "This software is distributed under the terms of the {}",
    "Content is available under {} unless otherwise noted",
    "Use of this source code is governed by the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# License names and aliases by family.
LICENSE_NAMES = {
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD 3-Clause License"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY 2.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-3.0-or-later",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("ISC", "ISC License"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "LGPL-2.1",
        "LGPLv3",
    ),
    "MIT": ("MIT", "MIT License", "MIT Licence", "Expat License"),
    "MPL": ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0"),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
    UNKNOWN: (
        "Artistic License, version 2.0",
        "Boost Software License 1.0",
        "Eclipse Public License",
        "GNU Free Documentation License",
        "Open Government Licence, version 3.0",
        "license below",
        "same terms",
    ),
}

# Characteristic sentences from the license texts and their standard headers.
LICENSE_PASSAGES = {
    "Apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MIT": (
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    # Synthetic hard negatives: ordinary sentences that share vocabulary with license notices.
    UNKNOWN: (
        "The clerk asked for a copy of my driving license.",
        "Only a licensed electrician may do this work.",
        "The prisoner was released under strict conditions.",
        "Version 2.0 of the software was released on Monday.",
        "They studied at MIT and now work on the Apache web server.",
        "Wir fahren mit dem Zug, und alle kommen mit.",
        "The museum is open to the general public, free of charge.",
        "All seats are reserved, and all passengers have the same rights.",
        "The gnu is a lesser known antelope.",
        "Creative people met in the commons to discuss international law.",
        "Please cc me by Friday, as the domain is not public yet.",
        "Mozilla and the BSD projects publish their source code.",
    ),
}


def build_standard_notices() -> list[tuple[str, str]]:
    """Return (family, text) pairs for every license name in every notice format, plus the license passages."""
    notices = [
        (family, fmt.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for fmt in NOTICE_FORMATS
    ]
    return notices + [
        (family, passage)
        for family, passages in LICENSE_PASSAGES.items()
        for passage in passages
    ]
