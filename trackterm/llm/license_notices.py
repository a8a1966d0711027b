"""Standard notice texts for common licenses, by SPDX identifier."""

_GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation; either version {version} of the License, or (at your option) any later "
    "version."
)
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# (SPDX identifier, notice text) pairs. A license may have several wordings.
_NOTICE_TEXTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_TERMS),
    (
        "BSD-3-Clause",
        f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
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
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (spdx, _GNU_HEADER.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (spdx, f"licensed under the GNU {name}, version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0")
        for code in _CREATIVE_COMMONS
    ),
    *(
        (f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International")
        for code, name in _CREATIVE_COMMONS.items()
    ),
)
_SPDX_TAGS = tuple(
    (spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_NOTICE_TEXTS)
)
NOTICES: tuple[tuple[str, str], ...] = _NOTICE_TEXTS + _SPDX_TAGS
