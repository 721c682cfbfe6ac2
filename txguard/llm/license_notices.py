"""Standard notices of well-known licences and negative examples for licence classification."""

# Aliases of each licence family, without version numbers. The longest match takes precedence.
LICENSE_NAMES = {
    "MIT": ("MIT", "Expat"),
    "Apache": ("Apache", "Apache Software License"),
    "BSD": ("BSD", "BSD Clause", "Simplified BSD", "BSD-style"),
    "ISC": ("ISC",),
    "GPL": ("GPL", "GNU GPL", "General Public License", "GNU General Public License"),
    "LGPL": (
        "LGPL",
        "GNU LGPL",
        "Lesser General Public License",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
    ),
    "AGPL": (
        "AGPL",
        "GNU AGPL",
        "Affero General Public License",
        "GNU Affero General Public License",
    ),
    "MPL": ("MPL", "Mozilla Public License"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "Public-Domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}
# These names have other meanings, so they do not count as a notice on their own.
AMBIGUOUS_NAMES = ("MIT", "Expat", "Apache", "BSD", "ISC", "MPL")

# Words that indicate a stricter variant. A match outside a known name excludes the family.
QUALIFIERS = {
    "GPL": ("lesser", "affero"),
    "CC-BY": ("nc", "nd", "sa"),
    "CC-BY-SA": ("nc", "nd"),
    "CC-BY-ND": ("nc",),
}

# Regex replacements that normalise spelling variants, applied in order to lower-cased text.
SPELLING_NORMALIZATIONS = {
    r"\bcc0\b": "cczero",
    r"v?\d+|\bversion\b": " ",
    "licenc": "licens",
    r"\bnon[\s-]*commercial\w*": "nc",
    r"\bno[\s-]*deriv\w*": "nd",
    r"\bshare[\s-]*alike": "sa",
}

# Templates that grant a licence, with a placeholder for its name.
GRANT_TEMPLATES = (
    "Licensed under the {} License",
    "Licensed under {}",
    "Released under the {} License",
    "Released under {}",
    "This work is licensed under a {} License",
    "This project is licensed under the terms of the {} license",
    "distributed under the terms of the {} license",
    "The code is distributed under the {} license",
    "Content is available under {} unless otherwise noted",
    "made available under the {} license",
    "published under a {} license",
    "This package is provided under the {} license",
    "is covered by the {} license",
    "Use of this code is governed by the {} license",
    "subject to the terms of the {} License",
    "You may use this file under the terms of the {} license",
    "This library is {} licensed",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "{} License",
)

# Templates that name a licence without granting it.
DENIAL_TEMPLATES = (
    "This work is not licensed under {}",
    "The logo is not released under the {} license",
    "These images are not covered by the {} license",
    "It is no longer available under the {} license",
    "The data is not available under {}",
    "The fonts are not licensed under the terms of the {} license",
    "The {} license does not apply to this folder",
    "is not distributed under the {} license",
    "It was never released under {}",
)

# Fragments for generating more examples. A negation before the verb turns a grant into a denial.
SUBJECTS = (
    "This file is",
    "Our server code is",
    "The pictures are",
    "They are",
    "All text was",
)
NEGATIONS = ("not", "never", "no longer")
VERBS = (
    "licensed",
    "released",
    "distributed",
    "offered",
    "shared",
    "given to you",
    "usable",
)
TERMS_TEMPLATES = (
    "under {}",
    "under the {}",
    "under the {} license",
    "under the terms of the {}",
)

# Standard notices by family. Those containing none of the names above are used as templates.
NOTICES = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Released under MIT",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
        "Released under Apache 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "Licensed under the ISC License",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License",
        "Released under the GNU GPL license",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "available under the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": ("Licensed under CC BY-ND 4.0",),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "Licensed under CC0 1.0",
        "CC0 1.0",
    ),
    "Proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission",
    ),
}

# Start and end patterns for full licence texts that mention other licences: the name in the title
# and the closing words of each version. A space matches any whitespace.
FULL_TEXT_MARKERS = {
    "Apache": ("Apache License", "END OF TERMS AND CONDITIONS"),
    "GPL": (
        "GNU GENERAL PUBLIC LICENSE",
        "General Public License instead of this License",
    ),
    "LGPL": (
        "GNU (?:LESSER|LIBRARY) GENERAL PUBLIC LICENSE",
        "all there is to it|choose that version for the Library",
    ),
    "MPL": (
        "Mozilla Public License|MOZILLA PUBLIC LICENSE",
        "as defined by the Mozilla Public License|Source Code for Your Modifications",
    ),
}

# Case-insensitive prefilter: a paragraph is classified if it matches any of these patterns, as
# every notice above does. "MIT" is case-sensitive because "mit" is a common German word.
KEYWORD_PATTERNS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    r"public[\s-]+domain",
    r"creative\s+commons",
    r"\b(?:[al]?gpl|mpl|bsd|isc|(?-i:MIT)|apache|spdx|cc0|cc[\s-]+by)(?:v?\d|\b)",
)

# Synthetic negative examples that contain the keywords but do not grant a licence.
NON_NOTICES = (
    "The trucker lost their license after the accident",
    "You need a licence to fish in this lake",
    "The bar is licensed to sell wine until midnight",
    "The court ruled on the human rights of all workers",
    "All citizens have equal rights under the law",
    "They asked for permission to leave the room",
    "Permission denied while opening the file",
    "The tax would redistribute income among the general public",
    "The facts were already in the public domain before the trial",
    "A licensed doctor must sign the form",
    "Your rights under this License end if you break its terms",
    "Nothing in this License limits what the law allows",
    "You must pass on a copy of this License with each work that is covered by it",
    "Each contributor grants you a patent license under the terms of this License",
    "The licensor may publish new versions of the License",
    "A work released under this License must keep its license notices",
    "Read the License for the permissions and limits under the License",
    "You may add other license terms to your own changes",
)

# Templates for negative examples in which an ambiguous name does not refer to a licence.
MENTION_TEMPLATES = (
    "{}",
    "They studied physics at {}",
    "The {} landed at noon",
    "Our server runs {}",
)

# Noise words added around notices during training so that the model learns to ignore them.
FILLER_WORDS = (
    "the of and to a in is it for this by on with as that be or from see file project copyright "
    "author software source code may not use except terms at version 2 3 0 2020 inc we are all"
).split()
