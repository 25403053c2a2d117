"""Default notice templates for license detection.

Braces mark the required phrases, each at least three words long, that distinguish a license from
others in its family. A notice that closely matches a template but lacks a required phrase
identifies only the license family.
"""

_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of {{the GNU {name}}} Public License"
    " as published by the Free Software Foundation; either {{version {version} of}} the License"
)
# SPDX identifier -> (name prefix before "Public License", version).
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
# Creative Commons license conditions: abbreviation -> full name.
_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# (SPDX identifier, notice template) pairs, covering both short and standard notices.
_NOTICES = (
    ("Apache-2.0", "Licensed under {the Apache License, Version 2.0}."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of {the Mozilla Public License, v. 2.0}.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (spdx, template.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENSES.items()
        for template in (
            "Licensed under {{the GNU {name}}} Public {{License, version {version}}}.",
            _GNU_HEADER,
        )
    ),
    *(
        (f"CC-{abbreviation}-4.0", template)
        for abbreviation, full_name in _COMMONS_LICENSES.items()
        for template in (
            f"Licensed under {{CC {abbreviation} 4.0}}.",
            f"Creative {{Commons {full_name} 4.0}} International License",
        )
    ),
)

TEMPLATES = (
    *_NOTICES,
    *((spdx, f"SPDX-{{License-Identifier: {spdx}}}") for spdx in dict(_NOTICES)),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# License -> the base license whose full text it extends with an additional clause.
EXTENSIONS = {"BSD-3-Clause": "BSD-2-Clause"}
