"""License notice templates used by the scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. Phrases in [brackets] are required and must appear unchanged."""

    license: str
    wording: str


# Case-insensitive keywords for blocks that may contain a notice with altered required phrases.
CUE_PATTERN = (
    "licen[cs]|copyright|rights\\W+reserved|public\\W+domain|permission|redistribution"
    "|creative\\W+commons|cc\\W+by|cc0|gpl"
)

# Maps each SPDX identifier to the license names used in notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause",),
    "BSD-3-Clause": ("BSD 3-Clause",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0", "CC BY 4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0", "CC BY-NC 4.0"),
    "CC-BY-NC-ND-4.0": (
        "Attribution-NonCommercial-NoDerivatives 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-NC-SA-4.0": ("Attribution-NonCommercial-ShareAlike 4.0", "CC BY-NC-SA 4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0", "CC BY-ND 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0", "CC BY-SA 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL-2.0"),
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the [GNU {}General Public License] as published by the Free Software Foundation, either"
    " [version {}] of the License, or (at your option) any later version."
)

# Grant clauses from the license texts or their standard headers.
LICENSE_GRANTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero ", 3),
    "Apache-2.0": (
        'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this'
        " file except in compliance with the License."
    ),
    "BSD": (
        "[Redistribution and use in source and binary forms, with or without modification, are"
        " permitted] provided that the following conditions are met:"
    ),
    "GPL-2.0": _GNU_HEADER.format("", 2),
    "GPL-3.0": _GNU_HEADER.format("", 3),
    "ISC": (
        "[Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that] the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "LGPL-3.0": _GNU_HEADER.format("Lesser ", 3),
    "MIT": (
        "[Permission is hereby granted, free of charge, to any person] obtaining a copy of this"
        ' software and associated documentation files (the "Software"), [to deal in the Software'
        " without restriction], including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."
    ),
    "Proprietary": "[All rights reserved].",
    "Unlicense": "This is [free and unencumbered software released into the public domain].",
}

DEFAULT_TEMPLATES = (
    *(
        Template(license, f"This work is licensed under the [{name}].")
        for license, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(license, f"[SPDX-License-Identifier: {license}]")
        for license in LICENSE_NAMES
    ),
    *(Template(license, wording) for license, wording in LICENSE_GRANTS.items()),
)
