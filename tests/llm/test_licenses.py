"""Every license signature on a sample mention; mentions are made up or quote the licenses."""

import re

import pytest

from pointsift.llm import licenses
from pointsift.llm.signatures import NAMES, TEXTS

GRANT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
GNU = "General Public License as published by the Free Software Foundation"
FREE_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Label and its mentions.
MENTIONS = {
    "gpl": ["the GNU GPL", "General Public License", "a GPL license", "the code is GPLed"],
    "gpl-1.0": ["GPLv1", "GNU General Public License, version 1"],
    "gpl-2.0": ["GPLv2", "GNU GPL v2.0", "GNU General Public License (GPL) version 2", "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html",
                f"GNU {GNU}; either version 2 of the License", "GNU General Public License version 2 as published by the Free Software Foundation"],
    "gpl-3.0": ["GPLv3", "GPL-3.0-or-later", "GNU General Public Licence, Version 3", "https://www.gnu.org/licenses/gpl-3.0.txt", f"GNU {GNU}, either version 3 of the License"],
    "lgpl": ["under the LGPL", "Lesser General Public License", "Library General Public License"],
    "lgpl-2.0": ["LGPLv2", "GNU Library General Public License version 2", f"GNU Library {GNU}; either version 2"],
    "lgpl-2.1": ["LGPLv2.1", "GNU Lesser General Public License v2.1", f"GNU Lesser {GNU}; either version 2.1"],
    "lgpl-3.0": ["LGPL3", "GNU Lesser General Public License version 3", f"GNU Lesser {GNU}, either version 3"],
    "agpl": ["the AGPL", "Affero General Public License"],
    "agpl-3.0": ["AGPLv3", "GNU Affero General Public License v3.0", f"GNU Affero {GNU}, either version 3"],
    "gfdl": ["GNU Free Documentation License", "GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"],
    "gfdl-1.2": ["GNU Free Documentation License, Version 1.2", "GFDL 1.2"],
    "gfdl-1.3": ["GNU Free Documentation License, Version 1.3", "GFDL v1.3"],
    "apache-1.1": ["Apache Software License, Version 1.1", "Apache-1.1"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license", "ASL 2.0", "http://www.apache.org/licenses/LICENSE-2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
                   "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"],
    "mit": ["the MIT License", "Expat license", "https://opensource.org/licenses/MIT", "licensed under MIT", GRANT + ", subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "mit-0": ["MIT No Attribution", "the MIT-0 license", GRANT + '. THE SOFTWARE IS PROVIDED "AS IS"'],
    "x11": ["X11 License", "X Consortium License"],
    "bsd": ["a BSD-style license", "Berkeley Software Distribution License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "0bsd": ["0BSD", "Zero-Clause BSD", FREE_USE + '. THE SOFTWARE IS PROVIDED "AS IS"'],
    "bsd-2-clause": ["2-clause BSD license", "BSD-2-Clause", "Simplified BSD License", "FreeBSD License",
                     "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE AUTHOR"],
    "bsd-3-clause": ["three-clause BSD", "BSD-3-Clause", "the new BSD license", "Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written permission."],
    "bsd-4-clause": ["4-clause BSD license", "BSD 4-Clause", "original BSD license",
                     "All advertising materials mentioning features or use of this software must display the following acknowledgement:"],
    "isc": ["ISC License", "Internet Systems Consortium license", FREE_USE + ", provided that the above copyright notice and this permission notice appear in all copies."],
    "mpl": ["Mozilla Public License"],
    "mpl-1.1": ["Mozilla Public License 1.1", "MPL 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "mpl-2.0": ["Mozilla Public License, v. 2.0", "MPL-2.0", "https://www.mozilla.org/MPL/2.0/", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "If a copy of the MPL was not distributed with this file, You can obtain one at"],
    "epl-1.0": ["Eclipse Public License 1.0", "EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"],
    "epl-2.0": ["Eclipse Public License - v 2.0", "EPL 2.0", "made available under the terms of the Eclipse Public License 2.0"],
    "cddl-1.0": ["Common Development and Distribution License", "CDDL", "The contents of this file are subject to the terms of the Common Development and Distribution License"],
    "cddl-1.1": ["Common Development and Distribution License 1.1", "CDDL 1.1"],
    "cpl-1.0": ["Common Public License", "CPL 1.0"],
    "ipl-1.0": ["IBM Public License Version 1.0"],
    "cpal-1.0": ["Common Public Attribution License", "CPAL 1.0"],
    "cc0-1.0": ["CC0", "Creative Commons Zero", "https://creativecommons.org/publicdomain/zero/1.0/", "has waived all copyright and related or neighboring rights"],
    "unlicense": ["The Unlicense", "see unlicense.org", "This is free and unencumbered software released into the public domain."],
    "wtfpl": ["WTFPL", "Do What The Fuck You Want To Public License", "You just DO WHAT THE FUCK YOU WANT TO."],
    "zlib": ["zlib/libpng license", "zlib License", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software."],
    "libpng": ["libpng license", "PNG Reference Library License"],
    "bsl-1.0": ["Boost Software License 1.0", "http://www.boost.org/LICENSE_1_0.txt",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"],
    "artistic-1.0": ["the Artistic License"],
    "artistic-2.0": ["Artistic License 2.0"],
    "python-2.0": ["PSF License Agreement", "Python Software Foundation License", "Python License 2.0"],
    "postgresql": ["PostgreSQL License", "Postgres license", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, "
                   "without fee, and without a written agreement is hereby granted"],
    "php-3.01": ["PHP License v3.01", "This product includes PHP software, freely available from"],
    "ruby": ["the Ruby license"],
    "vim": ["Vim license", "Vim is Charityware."],
    "openssl": ["OpenSSL License", "This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit"],
    "curl": ["the curl license"],
    "json": ["the JSON License", "The Software shall be used for Good, not Evil."],
    "beerware": ["Beerware License", "If we meet some day, and you think this stuff is worth it, you can buy me a beer"],
    "ncsa": ["University of Illinois/NCSA Open Source License", "UIUC license", "NCSA license"],
    "ofl-1.1": ["SIL Open Font License 1.1", "Open Font License, Version 1.1", "OFL-1.1", "This Font Software is licensed under the SIL Open Font License"],
    "lppl-1.3c": ["LaTeX Project Public License", "LPPL 1.3c"],
    "eupl-1.1": ["European Union Public Licence v. 1.1", "EUPL-1.1"],
    "eupl-1.2": ["European Union Public Licence v. 1.2", "EUPL 1.2"],
    "cecill-2.1": ["CeCILL Free Software License Agreement v2.1", "CeCILL-2.1"],
    "odbl-1.0": ["Open Data Commons Open Database License (ODbL)", "ODbL 1.0"],
    "odc-by-1.0": ["Open Data Commons Attribution License", "ODC-By"],
    "pddl-1.0": ["Public Domain Dedication and License", "PDDL"],
    "ogl-uk-3.0": ["Open Government Licence v3.0", "OGL 3.0"],
    "ms-pl": ["Microsoft Public License", "Ms-PL"],
    "ms-rl": ["Microsoft Reciprocal License", "Ms-RL"],
    "afl-3.0": ["Academic Free License", "AFL 3.0"],
    "osl-3.0": ["Open Software License v3.0", "OSL-3.0"],
    "ecl-2.0": ["Educational Community License", "ECL 2.0"],
    "upl-1.0": ["Universal Permissive License v 1.0", "UPL-1.0"],
    "apsl-2.0": ["Apple Public Source License", "APSL 2.0"],
    "qpl-1.0": ["Q Public License", "QPL 1.0"],
    "zpl-2.1": ["Zope Public License", "ZPL 2.1"],
    "w3c": ["W3C Software Notice and License"],
    "sleepycat": ["Sleepycat License"],
    "blueoak-1.0.0": ["Blue Oak Model License 1.0.0"],
    "mulanpsl-2.0": ["Mulan PSL v2"],
    "sspl-1.0": ["Server Side Public License", "SSPL"],
    "busl-1.1": ["Business Source License 1.1", "BUSL-1.1"],
    "elastic-2.0": ["Elastic License 2.0"],
    "polyform-noncommercial-1.0.0": ["PolyForm Noncommercial License 1.0.0"],
    "openrail": ["OpenRAIL-M license", "CreativeML Open RAIL-M", "BigScience RAIL License"],
    "llama": ["Llama 3.1 Community License Agreement"],
    "gemma": ["Gemma Terms of Use"],
    "public-domain": ["released to the public domain", "This work is in the public domain."],
}
COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivs",
}
for short, long in COMMONS.items():
    MENTIONS[f"cc-{short}"] = [f"CC {short.upper()}", f"Creative Commons {short.upper()}", f"Creative Commons {long}"]
    for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        MENTIONS[f"cc-{short}-{v}"] = [f"CC {short.upper()} {v}", f"Creative Commons {short.upper()} {v}", f"Creative Commons {long} {v}", f"https://creativecommons.org/licenses/{short}/{v}/"]


@pytest.fixture(scope="module")
def scanner():
    return licenses.Scanner(licenses.signature_rules())


def test_each_mention_gives_its_license(scanner):
    wrong = {}
    for label, mentions in MENTIONS.items():
        for mention in mentions:
            accepted = {d[0] for d in scanner.scan(f"Some words. {mention} More words.")[1] if d[4]}
            if label not in accepted or len(accepted) > 1:
                wrong[mention] = (label, accepted)
    assert not wrong


def test_each_signature_has_a_mention_and_each_match_its_keyword():
    lines = {label: [f" {' '.join(re.findall('[a-z0-9]+', m.lower()))} " for m in mentions] for label, mentions in MENTIONS.items()}
    everything = [line.replace(" ", f" {lead} ", 1) for group in lines.values() for line in group for lead in ("licensed under the", "subject to the terms of the")]
    everything += [line.replace("license", "licence") for line in everything]
    for rule in licenses.signature_rules():
        regex = re.compile(f" (?:{rule.regex})(?= )")
        assert all(rule.keyword in m.group() + " " for line in everything for m in regex.finditer(line)), rule
        if rule.priority in (10, licenses.TEXT_PRIORITY):
            assert any(regex.search(line) for line in lines[rule.label]), rule
    assert set(MENTIONS) == {*NAMES, *TEXTS}


def test_short_name_with_conditions_is_the_specific_license(scanner):
    assert [d[:3] for d in scanner.scan("Licensed under CC BY-NC 4.0.")[1] if d[4]] == [("cc-by-nc-4.0", 0, 7)]


def test_official_spelling_alone_is_enough(scanner):
    assert [d[0] for d in scanner.scan("European Union Public Licence v. 1.2")[1] if d[4]] == ["eupl-1.2"]


@pytest.mark.parametrize("regex, text", [("mit licen[cs]e", " mit licen"), ("(?:gnu )?gpl ?v?2", "gpl"), (r"ab?c(?: \S+){2,3}? end", " end ")])
def test_keyword_leaves_out_what_may_vary(regex, text):
    assert licenses.required_text(regex) == text


def test_alternatives_outside_groups_have_no_keyword():
    with pytest.raises(ValueError):
        licenses.required_text("gpl|mit")
