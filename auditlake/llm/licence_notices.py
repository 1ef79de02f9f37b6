"""Public licence names and notice templates used by the licence scan."""

from collections.abc import Iterator

PROPRIETARY = "proprietary"

# Name variants for each licence family.
NAMES = {
    "agpl": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3 or later",
        "the GNU AGPL",
        "AGPL-3.0-only",
    ),
    "apache": (
        "the Apache License, Version 2.0",
        "Apache-2.0",
        "the Apache Software License",
    ),
    "bsd": ("the BSD 3-Clause License", "BSD-2-Clause", "a BSD-style license"),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "gfdl": (
        "the GNU Free Documentation License, Version 1.3",
        "the GNU FDL",
        "GFDL-1.3-only",
    ),
    "gpl": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3 or later",
        "the GNU GPL",
        "GPL-3.0-only",
        "GPLv3",
    ),
    "lgpl": (
        "the GNU Lesser General Public License, version 2.1",
        "the GNU Lesser General Public License, version 3 or later",
        "the GNU Library General Public License, version 2",
        "the GNU LGPL",
        "LGPL-3.0-only",
    ),
    "mit": ("the MIT License", "MIT", "the Expat License"),
    "mpl": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License 1.1",
        "MPL-2.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# Public licences outside the listed families. Their grants are labelled unknown rather than
# assigned to the closest family.
UNLISTED_NAMES = (
    "the Academic Free License v. 3.0",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Common Development and Distribution License",
    "the Common Public License, v. 2.0",
    "the European Union Public License 1.1",
    "the ISC License",
    "the Microsoft Public License",
    "the Open Database License",
    "the Server Side Public License, version 1 or later",
    "the SIL Open Font License, Version 1.1",
    "a commercial license",
    "EUPL-1.2",
    "Zlib",
)

# Sentence templates that grant a named licence.
GRANTS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

# Held out from training so that calibration reflects performance on unseen phrasings.
UNSEEN_GRANTS = (
    "We publish this under {}.",
    "Made available to you under {}.",
    "License: {}",
)
UNSEEN_DENIALS = ("These files are not released under {}.", "A short history of {}.")

# Boilerplate shared by all GNU software licences, parameterised by licence name.
_GNU_PASSAGES = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation",
    "This library is free software; you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation",
    "See the {} for more details.",
    "You should have received a copy of the {}",
    "The Free Software Foundation may publish revised and/or new versions of the {} from time to"
    " time.",
    "{} Version 2, June 1991",
    "{} Version 3, 2007",
)


def _gnu_passages(name: str) -> tuple[str, ...]:
    return tuple(passage.format(name) for passage in _GNU_PASSAGES)


# Titles and standard passages from the licence texts.
PASSAGES = {
    "agpl": _gnu_passages("GNU Affero General Public License"),
    "apache": (
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License.",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge,"
        " royalty-free, irrevocable copyright license",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer",
    ),
    "gfdl": (
        "GNU Free Documentation License Version 1.3, November 2008",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
        "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",
    ),
    "gpl": _gnu_passages("GNU General Public License"),
    "lgpl": (
        *_gnu_passages("GNU Lesser General Public License"),
        *_gnu_passages("GNU Library General Public License"),
        "This version of the GNU Lesser General Public License incorporates the terms and"
        " conditions of version 3 of the GNU General Public License",
        "You may convey a Combined Work under terms of your choice",
        "Accompany the Combined Work with a copy of the GNU GPL and this license document.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "this permission notice shall be included in all copies or substantial portions of the"
        " Software.",
    ),
    "mpl": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
        " License); you may not use this file except in compliance with the License.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "CC0 1.0 Universal",
    ),
}

# Negative examples that mention a licence, or share its vocabulary, without granting it.
MENTIONS = (
    "The article compares {} with its alternatives.",
    "Critics have long debated {}.",
    "This work is not licensed under {}.",
    "It was not released under {}.",
    "It is not distributed under the terms of {}.",
    "Content is no longer available under {}.",
    "You have permission to link or combine it with a work licensed under {}.",
    "If you want that, use {} instead.",
)
HARD_NEGATIVES = (
    "The pilot was licensed to carry passengers.",
    "A new version of the program was released last week.",
    "The suspect was released under strict conditions.",
    "The park is open to the general public, free of charge.",
    "All seats are reserved, and human rights are on the agenda.",
    "She studied at MIT and works for a software foundation.",
    "The Apache server writes a log file.",
    "Creative work was debated in the House of Commons.",
)

# These lines often precede a licence grant and do not override it.
COPYRIGHT_LINES = (
    "Copyright the authors. All rights reserved.",
    "All rights reserved.",
)


def notice_templates() -> dict[str, list[str]]:
    """Return the notice templates for each licence family."""
    return {
        family: [
            grant.format(name) for name in NAMES.get(family, ()) for grant in GRANTS
        ]
        + list(PASSAGES.get(family, ()))
        for family in sorted(NAMES | PASSAGES)
    }


def unlisted_grants() -> list[str]:
    return [grant.format(name) for name in UNLISTED_NAMES for grant in GRANTS]


def negative_examples() -> list[str]:
    return [*HARD_NEGATIVES, *unlisted_grants(), *_format_with_licence_names(MENTIONS)]


def calibration_examples() -> Iterator[tuple[str | None, str]]:
    """Yield `(family, sentence)` calibration pairs, with None if no listed family is granted."""
    for family, names in (*NAMES.items(), (None, UNLISTED_NAMES)):
        yield from (
            (family, grant.format(name)) for name in names for grant in UNSEEN_GRANTS
        )
    yield from (
        (None, sentence) for sentence in _format_with_licence_names(UNSEEN_DENIALS)
    )


def _format_with_licence_names(templates: tuple[str, ...]) -> list[str]:
    return [
        text.format(name)
        for names in NAMES.values()
        for name in names
        for text in templates
    ]
