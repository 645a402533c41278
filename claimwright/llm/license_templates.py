"""Default notice templates for license scanning."""

# Maps each SPDX license identifier to common wordings of its notice and the opening of the license text.
_NOTICES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GFDL-1.3": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

_GPL_NOTICES = {
    f"GPL-{version}.0": [
        f"GNU General Public License, version {version}",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        f"by the Free Software Foundation, either version {version} of the License",
    ]
    for version in (2, 3)
}

# The conditions that Creative Commons licenses combine.
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

_CREATIVE_COMMONS_NOTICES = {
    f"CC-{code}-4.0": [
        f"Licensed under CC {code} 4.0",
        f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_CONDITIONS.get, code.split('-')))} 4.0",
    ]
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}

LICENSE_TEMPLATES = tuple(
    (name, text)
    for name, texts in (_NOTICES | _GPL_NOTICES | _CREATIVE_COMMONS_NOTICES).items()
    for text in texts
)
