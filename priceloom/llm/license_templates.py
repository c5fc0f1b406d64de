"""License name and notice templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text pattern for a license label. Phrases in braces are required; without braces, the entire text is required.

    `relevance` is the score of an exact match, since a name alone is weaker evidence than a notice. `base` flags the
    generic names of common license families.
    """

    label: str
    wording: str
    relevance: float = 1.0
    base: bool = False


_BASE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# Additional license names and SPDX short identifiers.
_NAMES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl", "Mozilla Public License"),
)

# Opening text of each license's standard notice.
_NOTICES = (
    (
        "apache-2.0",
        "Licensed under the {Apache License}, Version {2.0} (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "gpl-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2} of the License",
    ),
    (
        "gpl-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3} of the License",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "mit",
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)

TEMPLATES = (
    *(
        LicenseTemplate(label, wording, relevance=0.6, base=True)
        for label, wording in _BASE_NAMES
    ),
    *(LicenseTemplate(label, wording, relevance=0.8) for label, wording in _NAMES),
    *(LicenseTemplate(label, wording) for label, wording in _NOTICES),
)
