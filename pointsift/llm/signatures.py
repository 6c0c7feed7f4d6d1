"""Signatures of licenses: their names in running text, and sentences of their notices and full texts.

Signatures are regular expressions over lowered words that single spaces part.
``license`` also matches ``licence``, and ``@`` stands between a name and its
version: ``gpl@2`` matches ``gpl 2``, ``gplv2``, ``gpl v2`` and ``gpl version 2``.
Alternatives stand in groups, so that every signature has text that all its
matches contain.
"""

from __future__ import annotations

#: Ways to name a license. Where one name lies within another, the longer one counts.
NAMES: dict[str, tuple[str, ...]] = {
    "gpl": (r"gnu gpl", r"(?:gnu )?general public license", r"gpl license", r"gpled"),
    "gpl-1.0": (r"(?:gnu )?gpl@1(?: 0)?", r"(?:gnu )?general public license@1(?: 0)?"),
    "gpl-2.0": (r"(?:gnu )?gpl@2(?: 0)?", r"(?:gnu )?general public license(?: gpl)?@2(?: 0)?", r"gnu org licenses(?: old licenses)? gpl 2 0"),
    "gpl-3.0": (r"(?:gnu )?gpl@3(?: 0)?", r"(?:gnu )?general public license(?: gpl)?@3(?: 0)?", r"gnu org licenses gpl 3 0"),
    "lgpl": (r"(?:gnu )?lgpl", r"(?:gnu )?lesser general public license", r"(?:gnu )?library general public license"),
    "lgpl-2.0": (r"(?:gnu )?lgpl@2(?: 0)?", r"(?:gnu )?library general public license(?: lgpl)?@2(?: 0)?"),
    "lgpl-2.1": (r"(?:gnu )?lgpl@2 1", r"(?:gnu )?lesser general public license(?: lgpl)?@2(?: 1)?"),
    "lgpl-3.0": (r"(?:gnu )?lgpl@3(?: 0)?", r"(?:gnu )?lesser general public license(?: lgpl)?@3(?: 0)?"),
    "agpl": (r"(?:gnu )?agpl", r"(?:gnu )?affero general public license"),
    "agpl-3.0": (r"(?:gnu )?agpl@3(?: 0)?", r"(?:gnu )?affero general public license(?: agpl)?@3(?: 0)?"),
    "gfdl": (r"gnu free documentation license", r"gfdl"),
    "gfdl-1.2": (r"gnu free documentation license@1 2", r"gfdl@1 2"),
    "gfdl-1.3": (r"gnu free documentation license@1 3", r"gfdl@1 3"),
    "apache-1.1": (r"apache(?: software)? license@1 1", r"apache@1 1"),
    "apache-2.0": (r"apache(?: software)? license@2(?: 0)?", r"apache@2 0(?: license)?", r"asl@2 0", r"apache org licenses license 2 0"),
    "mit": (r"mit(?: expat| x11)? license", r"expat license", r"opensource org licenses? mit"),
    "mit-0": (r"mit no attribution(?: license)?", r"mit 0 license"),
    "x11": (r"x11 license", r"x consortium license"),
    "bsd": (r"bsd(?: style)? license", r"berkeley software distribution license"),
    "0bsd": (r"0bsd", r"zero clause bsd(?: license)?"),
    "bsd-2-clause": (r"(?:2|two) clause bsd(?: license)?", r"bsd (?:2|two) clause(?: license)?", r"simplified bsd license", r"freebsd license"),
    "bsd-3-clause": (r"(?:3|three) clause bsd(?: license)?", r"bsd (?:3|three) clause(?: license)?", r"(?:new|revised|modified) bsd license"),
    "bsd-4-clause": (r"(?:4|four) clause bsd(?: license)?", r"bsd (?:4|four) clause(?: license)?", r"(?:original|old) bsd license"),
    "isc": (r"isc license", r"internet systems consortium license"),
    "mpl": (r"mozilla public license",),
    "mpl-1.1": (r"mozilla public license@1 1", r"mpl@1 1"),
    "mpl-2.0": (r"mozilla public license(?: mpl)?@2(?: 0)?", r"mpl@2 0", r"mozilla org mpl 2 0"),
    "epl-1.0": (r"eclipse public license@1(?: 0)?", r"epl@1 0"),
    "epl-2.0": (r"eclipse public license@2(?: 0)?", r"epl@2 0"),
    "cddl-1.0": (r"common development and distribution license(?: cddl)?(?:@1(?: 0)?)?", r"cddl(?:@1 0)?"),
    "cddl-1.1": (r"common development and distribution license(?: cddl)?@1 1", r"cddl@1 1"),
    "cpl-1.0": (r"common public license(?:@1(?: 0)?)?", r"cpl@1 0"),
    "ipl-1.0": (r"ibm public license(?:@1(?: 0)?)?",),
    "cpal-1.0": (r"common public attribution license(?:@1(?: 0)?)?", r"cpal@1 0"),
    "cc0-1.0": (r"cc0(?:@1 0)?(?: universal)?", r"creative commons zero(?:@1 0)?", r"creativecommons org publicdomain zero 1 0"),
    "unlicense": (r"(?:the )?unlicense", r"unlicense org"),
    "wtfpl": (r"wtfpl", r"do what the fuck you want to public license"),
    "zlib": (r"zlib(?: libpng)? license", r"zlib license"),
    "libpng": (r"libpng license", r"png reference library license"),
    "bsl-1.0": (r"boost software license(?:@1(?: 0)?)?", r"boost org license 1 0"),
    "artistic-1.0": (r"artistic license(?:@1(?: 0)?)?",),
    "artistic-2.0": (r"artistic license@2(?: 0)?",),
    "python-2.0": (r"psf license(?: agreement)?", r"python software foundation license", r"python license@2(?: 0)?"),
    "postgresql": (r"postgresql license", r"postgres license"),
    "php-3.01": (r"php license(?:@3 01)?",),
    "ruby": (r"ruby license",),
    "vim": (r"vim license",),
    "openssl": (r"openssl license",),
    "curl": (r"curl license",),
    "json": (r"json license",),
    "beerware": (r"beer ?ware license",),
    "ncsa": (r"university of illinois ncsa open source license", r"uiuc license", r"ncsa license"),
    "ofl-1.1": (r"sil open font license(?:@1 1)?", r"open font license@1 1", r"ofl@1 1"),
    "lppl-1.3c": (r"latex project public license(?:@1 3c?)?", r"lppl(?:@1 3c?)?"),
    "eupl-1.1": (r"european union public license(?: eupl)?@1 1", r"eupl@1 1"),
    "eupl-1.2": (r"european union public license(?: eupl)?@1 2", r"eupl@1 2"),
    "cecill-2.1": (r"cecill(?: free software)? license(?: agreement)?(?:@2 1)?", r"cecill@2 1"),
    "odbl-1.0": (r"open (?:data commons open )?database license(?: odbl)?(?:@1(?: 0)?)?", r"odbl(?:@1 0)?"),
    "odc-by-1.0": (r"open data commons attribution license(?:@1(?: 0)?)?", r"odc by(?:@1 0)?"),
    "pddl-1.0": (r"public domain dedication and license(?:@1(?: 0)?)?", r"pddl(?:@1 0)?"),
    "ogl-uk-3.0": (r"open government license@3(?: 0)?", r"ogl@3 0"),
    "ms-pl": (r"microsoft public license", r"ms pl"),
    "ms-rl": (r"microsoft reciprocal license", r"ms rl"),
    "afl-3.0": (r"academic free license(?:@3(?: 0)?)?", r"afl@3 0"),
    "osl-3.0": (r"open software license(?:@3(?: 0)?)?", r"osl@3 0"),
    "ecl-2.0": (r"educational community license(?:@2(?: 0)?)?", r"ecl@2 0"),
    "upl-1.0": (r"universal permissive license(?:@1(?: 0)?)?", r"upl@1 0"),
    "apsl-2.0": (r"apple public source license(?:@2(?: 0)?)?", r"apsl@2 0"),
    "qpl-1.0": (r"q public license(?:@1(?: 0)?)?", r"qpl@1 0"),
    "zpl-2.1": (r"zope public license(?:@2 1)?", r"zpl@2 1"),
    "w3c": (r"w3c software(?: notice)?(?: and)? license",),
    "sleepycat": (r"sleepycat license",),
    "blueoak-1.0.0": (r"blue oak model license(?:@1 0 0)?",),
    "mulanpsl-2.0": (r"mulan (?:psl|permissive software license)(?:@2(?: 0)?)?",),
    "sspl-1.0": (r"server side public license(?:@1(?: 0)?)?", r"sspl(?:@1(?: 0)?)?"),
    "busl-1.1": (r"business source license(?:@1 1)?", r"busl@1 1"),
    "elastic-2.0": (r"elastic license(?:@2(?: 0)?)?",),
    "polyform-noncommercial-1.0.0": (r"polyform noncommercial license(?:@1 0 0)?",),
    "openrail": (r"(?:bigscience |creativeml )?open ?rail(?: ?m)? license", r"creativeml open rail m", r"bigscience rail license"),
    "llama": (r"llama (?:\d )*community license(?: agreement)?",),
    "gemma": (r"gemma terms of use",),
}

#: Creative Commons licenses: label, the conditions in short, and written out.
_COMMONS = (
    ("cc-by", r"by", r"attribution"),
    ("cc-by-sa", r"by sa", r"attribution share ?alike"),
    ("cc-by-nc", r"by nc", r"attribution non ?commercial"),
    ("cc-by-nd", r"by nd", r"attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", r"by nc sa", r"attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", r"by nc nd", r"attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
)
for _label, _short, _long in _COMMONS:
    NAMES[_label] = (rf"cc {_short}", rf"creative commons {_short}", rf"creative commons {_long}")
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _number = _version.replace(".", " ")
        NAMES[f"{_label}-{_version}"] = (
            rf"cc {_short}@{_number}",
            rf"creative commons {_short}@{_number}",
            rf"creative commons {_long}(?: license)?(?: cc {_short})?@{_number}(?: international| unported| generic)?",
            rf"creativecommons org licenses {_short} {_number}",
        )

#: Sentences of notices and full texts, which need not name the license.
TEXTS: dict[str, tuple[str, ...]] = {
    "gpl-2.0": (r"gnu general public license as published by the free software foundation (?:either )?version 2", r"gnu general public license version 2 as published by the free software foundation"),
    "gpl-3.0": (r"gnu general public license as published by the free software foundation (?:either )?version 3",),
    "lgpl-2.0": (r"gnu library general public license as published by the free software foundation (?:either )?version 2",),
    "lgpl-2.1": (r"gnu lesser general public license as published by the free software foundation (?:either )?version 2 1",),
    "lgpl-3.0": (r"gnu lesser general public license as published by the free software foundation (?:either )?version 3",),
    "agpl-3.0": (r"gnu affero general public license as published by the free software foundation (?:either )?version 3",),
    "apache-2.0": (
        r"licensed under the apache license version 2 0 the license you may not use this (?:file|work|software) except in compliance with the license",
        r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except as stated in this section patent) license",
    ),
    "mit": (
        r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        r"the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software",
        r"licensed under (?:the )?mit",
    ),
    "mit-0": (r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: \S+){20,60}? is furnished to do so the software is provided as is",),
    "bsd": (r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",),
    "bsd-2-clause": (r"in the documentation and or other materials provided with the distribution this software is provided by",),
    "bsd-3-clause": (r"neither the names? of(?: \S+){1,20}? may be used to endorse or promote products derived from this software without specific prior written permission",),
    "bsd-4-clause": (r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment",),
    "isc": (r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",),
    "0bsd": (r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided as is",),
    "mpl-1.1": (r"the contents of this file are subject to the mozilla public license version 1 1",),
    "mpl-2.0": (r"this source code form is subject to the terms of the mozilla public license v 2 0", r"if a copy of the mpl was not distributed with this file you can obtain one at"),
    "epl-1.0": (r"made available under the terms of the eclipse public license v1 0",),
    "epl-2.0": (r"made available under the terms of the eclipse public license(?: v)? ?2 0",),
    "cddl-1.0": (r"the contents of this file are subject to the terms of the common development and distribution license",),
    "cc0-1.0": (r"has (?:dedicated the work to the public domain by waiving|waived) all (?:copyright and related or neighboring rights|of his or her rights)",),
    "unlicense": (r"this is free and unencumbered software released into the public domain",),
    "wtfpl": (r"you just do what the fuck you want to",),
    "zlib": (r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software",),
    "bsl-1.0": (r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",),
    "postgresql": (r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted",),
    "json": (r"the software shall be used for good not evil",),
    "beerware": (r"if we meet some day and you think this stuff is worth it you can buy me a beer",),
    "ofl-1.1": (r"this font software is licensed under the sil open font license",),
    "vim": (r"vim is charityware",),
    "openssl": (r"this product includes software developed by the openssl project for use in the openssl toolkit",),
    "php-3.01": (r"this product includes php software freely available from",),
    "gfdl": (r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",),
    "public-domain": (r"(?:released|placed|dedicated) (?:in)?to the public domain", r"this (?:work|file|code|software|document) is in the public domain"),
}
