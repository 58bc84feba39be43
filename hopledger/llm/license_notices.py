"""Default license notices for license scanning."""

from __future__ import annotations

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# (SPDX identifier, text) pairs. Each text is a common one-line license statement or the start of a standard notice.
NOTICES: tuple[tuple[str, str], ...] = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        (f"CC-{terms}-4.0", f"Licensed under CC {terms} 4.0.")
        for terms in _CREATIVE_COMMONS
    ),
    *(
        (f"CC-{terms}-4.0", f"Creative Commons {name} 4.0 International")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
    *(
        (spdx, f"licensed under the GNU {name}, version {version}")
        for spdx, (name, version) in _GNU.items()
    ),
    *(
        (
            spdx,
            f"GNU {name} as published by the Free Software Foundation, either version {version} of the License",
        )
        for spdx, (name, version) in _GNU.items()
    ),
)
