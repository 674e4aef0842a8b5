"""Labelled training paragraphs and reference templates for the licence classifier."""

UNKNOWN = "unknown"
NO_LICENSE = "none"

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as"
    " published by the Free Software Foundation"
)

# Common licence notice wordings, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "This project is published under {}, see the LICENSE file for details.",
)

# Aliases for each licence family. The synthetic names at the end train the classifier to
# recognise notices for licences outside these families.
LICENSE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache-2.0"),
    "BSD": ("the BSD License", "BSD-3-Clause", "BSD-2-Clause", "a BSD-style license"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
        "the GPLv3",
        "the GPLv2",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "MIT", "an MIT-style license"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "public-domain": (
        "CC0 1.0",
        "the CC0 1.0 Universal Public Domain Dedication",
        "the Unlicense",
    ),
    UNKNOWN: (
        "the Quillon License",
        "the Quillon License, Version 2.0",
        "the Harrow Public License, version 3",
        "a Harrow International License",
        "QHL-1.0",
        "QHL 4.0",
    ),
}

# Sentences from the standard texts and notices of each family.
LICENSE_PASSAGES = {
    "AGPL": ("This program " + _GNU_GRANT.format("GNU Affero General Public License"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ),
    "GPL": ("This program " + _GNU_GRANT.format("GNU General Public License"),),
    "LGPL": ("This library " + _GNU_GRANT.format("GNU Lesser General Public License"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ),
}

# Licence names that also have other meanings, and synthetic sentences that only mention them.
AMBIGUOUS_WORDS = ("MIT", "Apache", "BSD", "GNU", "Mozilla", "CC")
MENTION_TEMPLATES = (
    "{}",
    "They met at {}.",
    "A report on {} was published.",
    "It was released by {}.",
)

# Synthetic sentences that share vocabulary with licence notices but are not notices.
HARD_NEGATIVES = (
    "The Apache helicopter was released from service.",
    "He lost his driving license last year.",
    "The general public was not informed.",
    "All seats are reserved for members.",
    "Human rights apply to all people.",
    "Version 2.0 of this software was released today.",
    "Version 3 is available, see the file for details.",
    "The restaurant is licensed to sell wine.",
    "The prisoner was released under strict conditions.",
    "The gnu is an antelope of the open plains.",
    "The House of Commons praised the creative work.",
    "This project is published by an international foundation.",
    "Permission is granted to use this library free of charge on Sundays.",
    "The server runs on BSD and its source code is available.",
    "Please cc me by Monday.",
    "The public can register a domain under these terms.",
    "Mozilla published version 4.0 of its browser.",
)
