"""Signatures for detecting licenses and rights notices.

A signature is a regular expression matched against normalized text: lowercase words joined by single spaces, so
"GPL-2.0+" becomes ``gpl 2 0``. It must start with literal words, which serve as its keyword, and it matches whole words
only. ``~`` matches a gap of up to eight words, and ``#2`` matches a version number such as 2, v2, 2.0 or version 2.
"""

from enum import IntEnum


class Priority(IntEnum):
    """Strength of evidence for a signature. A match suppresses overlapping matches of lower priority."""

    MENTION = 30
    NAME = 50
    VERSION = 70
    VARIANT = 80
    TEXT = 90
    DENIAL = 100


# Label for signatures that catch false positives. They suppress other matches and are not reported.
NO_LICENSE = ""

SIGNATURES: dict[Priority, dict[str, tuple[str, ...]]] = {
    Priority.DENIAL: {
        NO_LICENSE: (
            r"not (licensed|released|distributed|available) under (the |a |an )?(gnu )?\w+",
            r"no longer (licensed|released|distributed) under (the |a |an )?(gnu )?\w+",
            r"not (in|part of) the public domain",
            r"incompatible with (the )?(gnu )?[al]?gpl",
            r"gpl (in)?compatible",
        ),
    },
    Priority.TEXT: {
        "mit": (
            r"permission is hereby granted free of charge to any person obtaining a copy of this software",
            r"the above copyright notice and this permission notice shall be included in all copies",
        ),
        "isc": (
            r"permission to use copy modify and (or )?distribute this software for any purpose with or without",
        ),
        "hpnd": (
            r"permission to use copy modify and distribute this software and its documentation for any purpose",
        ),
        "bsd": (
            r"redistribution and use in source and binary forms with or without modification are permitted",
            r"redistributions of source code must retain the above copyright notice",
        ),
        "bsd-3-clause": (
            r"neither the name of~nor the names of its contributors may be used to endorse",
        ),
        "bsd-4-clause": (
            r"all advertising materials mentioning features or use of this software",
        ),
        "apache-2.0": (
            r"licensed to the apache software foundation~contributor license agreements",
            r"apache org licenses license 2 0",
        ),
        "mpl-2.0": (
            r"this source code form is subject to the terms of the mozilla public license #2",
        ),
        "unlicense": (
            r"this is free and unencumbered software released into the public domain",
        ),
        "zlib": (r"altered source versions must be plainly marked as such",),
        "bsl-1.0": (
            r"permission is hereby granted free of charge to any person or organization obtaining",
        ),
        "cc0-1.0": (r"to the extent possible under law~waived all copyright",),
        "ofl-1.1": (r"this font software is licensed under the sil open font license",),
        "json": (r"the software shall be used for good not evil",),
        "beerware": (r"you can buy me a beer in return",),
        "fsfap": (
            r"copying and distribution of this file with or without modification are permitted in any medium",
        ),
        "gfdl": (r"with no invariant sections no front cover texts",),
        "proprietary": (
            r"unauthorized (copying|use|reproduction|distribution)~is (strictly )?prohibited",
            r"no part of this (publication|book|document|work|material) may be reproduced",
            r"may not be (published|reproduced|copied|redistributed)~without~(permission|consent)",
        ),
    },
    Priority.VARIANT: {
        "gpl-2.0-or-later": (
            r"general public license~(either )?#2~any later version",
            r"gpl ?#2 or (later|newer)",
        ),
        "gpl-3.0-or-later": (
            r"general public license~(either )?#3~any later version",
            r"gpl ?#3 or (later|newer)",
        ),
        "lgpl-2.1-or-later": (
            r"lesser general public license~#2 1~any later version",
            r"lgpl ?#2 1 or later",
        ),
        "lgpl-3.0-or-later": (
            r"lesser general public license~#3~any later version",
            r"lgpl ?#3 or later",
        ),
        "lgpl-2.0-or-later": (
            r"library general public license~#2~any later version",
            r"lgpl ?#2 or later",
        ),
        "agpl-3.0-or-later": (
            r"affero general public license~#3~any later version",
            r"agpl ?#3 or later",
        ),
        "cc-by-nc-sa": (
            r"cc by nc sa",
            r"attribution non ?commercial share ?alike",
            r"creativecommons org licenses by nc sa",
            r"namensnennung nicht kommerziell weitergabe unter gleichen bedingungen",
        ),
        "cc-by-nc-nd": (
            r"cc by nc nd",
            r"attribution non ?commercial no ?deriv(s|atives|ative works)",
            r"creativecommons org licenses by nc nd",
        ),
        "classpath-exception": (r"classpath exception",),
        "llvm-exception": (r"with llvm exceptions?",),
        "gcc-exception": (r"gcc runtime library exception",),
        "commons-clause": (r"commons clause license condition",),
    },
    Priority.VERSION: {
        "gpl-1.0": (r"general public licen[sc]e (gpl )?#1", r"gpl ?#1"),
        "gpl-2.0": (
            r"general public licen[sc]e (gpl )?#2",
            r"gpl ?#2",
            r"version 2 of the gnu general public license",
        ),
        "gpl-3.0": (
            r"general public licen[sc]e (gpl )?#3",
            r"gpl ?#3",
            r"version 3 of the gnu general public license",
        ),
        "lgpl-2.0": (r"library general public licen[sc]e #2", r"lgpl ?#2"),
        "lgpl-2.1": (r"lesser general public licen[sc]e (lgpl )?#2 1", r"lgpl ?#2 1"),
        "lgpl-3.0": (r"lesser general public licen[sc]e (lgpl )?#3", r"lgpl ?#3"),
        "agpl-3.0": (r"affero general public licen[sc]e (agpl )?#3", r"agpl ?#3"),
        "gfdl-1.2": (r"free documentation licen[sc]e #1 2", r"gfdl #1 2"),
        "gfdl-1.3": (r"free documentation licen[sc]e #1 3", r"gfdl #1 3"),
        "apache-1.1": (r"apache (software )?licen[sc]e #1 1",),
        "apache-2.0": (
            r"apache (software )?licen[sc]e #2",
            r"apache #2 licen[sc]ed?",
            r"identifier apache 2 0",
        ),
        "mit-0": (r"mit no attribution", r"identifier mit 0"),
        "bsd-2-clause": (
            r"bsd (2|two) clause",
            r"2 clause bsd",
            r"simplified bsd licen[sc]e",
            r"freebsd licen[sc]e",
        ),
        "bsd-3-clause": (
            r"bsd (3|three) clause",
            r"3 clause bsd",
            r"new bsd licen[sc]e",
            r"modified bsd licen[sc]e",
        ),
        "bsd-4-clause": (r"bsd (4|four) clause", r"original bsd licen[sc]e"),
        "0bsd": (r"0bsd", r"bsd zero clause", r"zero clause bsd"),
        "mpl-1.1": (r"mozilla public licen[sc]e #1 1", r"mpl #1 1"),
        "mpl-2.0": (r"mozilla public licen[sc]e #2", r"mpl ?#2"),
        "epl-1.0": (
            r"eclipse public licen[sc]e #1",
            r"epl 1 0",
            r"eclipse org legal epl v10",
        ),
        "epl-2.0": (r"eclipse public licen[sc]e #2", r"epl 2 0"),
        "cddl-1.0": (
            r"common development and distribution licen[sc]e (cddl )?#1",
            r"cddl #1",
        ),
        "cddl-1.1": (
            r"common development and distribution licen[sc]e (cddl )?#1 1",
            r"cddl #1 1",
        ),
        "eupl-1.1": (r"european union public licen[sc]e (eupl )?#1 1", r"eupl #1 1"),
        "eupl-1.2": (r"european union public licen[sc]e (eupl )?#1 2", r"eupl #1 2"),
        "artistic-1.0": (r"artistic licen[sc]e #1",),
        "artistic-2.0": (r"artistic licen[sc]e #2", r"identifier artistic 2 0"),
        "afl-3.0": (r"academic free licen[sc]e (afl )?#3", r"afl 3 0"),
        "osl-3.0": (r"open software licen[sc]e (osl )?#3", r"osl 3 0"),
        "ecl-2.0": (r"educational community licen[sc]e #2", r"ecl 2 0"),
        "bsl-1.0": (r"boost software licen[sc]e", r"bsl 1 0", r"boost org license 1 0"),
        "busl-1.1": (r"business source licen[sc]e", r"busl 1 1"),
        "sspl-1.0": (r"server side public licen[sc]e", r"sspl ?#1"),
        "elastic-2.0": (r"elastic licen[sc]e #2",),
        "ofl-1.1": (r"open font licen[sc]e", r"ofl 1 1"),
        "lppl-1.3c": (r"latex project public licen[sc]e", r"lppl 1 3c?"),
        "upl-1.0": (r"universal permissive licen[sc]e", r"upl 1 0"),
        "mulanpsl-2.0": (r"mulan (psl|permissive software licen[sc]e) #2",),
        "blueoak-1.0.0": (r"blue oak model licen[sc]e",),
        "cecill-2.1": (r"cecill #2 1",),
        "cecill-b": (r"cecill b",),
        "cecill-c": (r"cecill c",),
        "cc-by-sa": (
            r"cc by sa",
            r"attribution share ?alike",
            r"creativecommons org licenses by sa",
            r"namensnennung weitergabe unter gleichen bedingungen",
            r"attribution partage dans les mêmes conditions",
            r"atribución compartir ?igual",
        ),
        "cc-by-nc": (
            r"cc by nc",
            r"attribution non ?commercial",
            r"creativecommons org licenses by nc",
            r"namensnennung nicht kommerziell",
            r"attribution pas d utilisation commerciale",
            r"atribución no ?comercial",
        ),
        "cc-by-nd": (
            r"cc by nd",
            r"attribution no ?deriv(s|atives|ative works)",
            r"creativecommons org licenses by nd",
        ),
        "cc0-1.0": (
            r"cc0",
            r"creative commons zero",
            r"creativecommons org publicdomain zero",
        ),
        "odbl-1.0": (r"open database licen[sc]e", r"odbl"),
        "odc-by-1.0": (r"open data commons attribution", r"odc by"),
        "pddl-1.0": (r"public domain dedication and licen[sc]e",),
        "cdla-permissive": (
            r"community data licen[sc]e agreement permissive",
            r"cdla permissive",
        ),
        "cdla-sharing": (
            r"community data licen[sc]e agreement sharing",
            r"cdla sharing",
        ),
    },
    Priority.NAME: {
        "gpl": (
            r"general public licen[sc]e",
            r"gnu gpl",
            r"licence publique générale",
            r"licencia pública general",
        ),
        "lgpl": (
            r"lesser general public licen[sc]e",
            r"library general public licen[sc]e",
            r"gnu lgpl",
        ),
        "agpl": (r"affero (general public licen[sc]e|gpl)", r"gnu agpl"),
        "gfdl": (r"free documentation licen[sc]e", r"gnu fdl"),
        "mit": (
            r"mit licen[sc]ed?",
            r"license mit",
            r"identifier mit",
            r"expat licen[sc]e",
            r"opensource org licenses mit",
            r"licensed under (the )?mit",
        ),
        "apache": (r"apache (software )?licen[sc]e",),
        "bsd": (r"bsd (style |like )?licen[sc]ed?",),
        "isc": (r"isc licen[sc]e", r"identifier isc"),
        "mpl": (r"mozilla public licen[sc]e",),
        "epl": (r"eclipse public licen[sc]e",),
        "cpl": (r"common public licen[sc]e",),
        "cddl": (r"common development and distribution licen[sc]e",),
        "eupl": (r"european union public licen[sc]e",),
        "artistic": (
            r"perl artistic licen[sc]e",
            r"under the same terms as perl itself",
        ),
        "zlib": (r"zlib (libpng )?licen[sc]e", r"identifier zlib"),
        "python": (r"python software foundation licen[sc]e", r"psf licen[sc]e"),
        "php": (r"php licen[sc]e",),
        "ruby": (r"ruby licen[sc]e",),
        "postgresql": (r"postgresql licen[sc]e",),
        "openssl": (r"openssl licen[sc]e",),
        "ncsa": (r"ncsa open source licen[sc]e",),
        "w3c": (r"w3c software (and document )?(notice and )?licen[sc]e",),
        "unicode": (r"unicode (inc )?licen[sc]e",),
        "zpl": (r"zope public licen[sc]e",),
        "ms-pl": (r"microsoft public licen[sc]e",),
        "ms-rl": (r"microsoft reciprocal licen[sc]e",),
        "apsl": (r"apple public source licen[sc]e",),
        "unlicense": (r"the unlicense", r"unlicense org"),
        "wtfpl": (r"wtfpl",),
        "beerware": (r"beer ?ware licen[sc]e",),
        "polyform": (r"polyform (noncommercial|small business|shield|strict)",),
        "openrail": (r"openrail", r"responsible ai licen[sc]e"),
        "ogl": (r"open government licen[sc]e",),
        "etalab": (r"licence ouverte",),
        "dl-de": (r"datenlizenz deutschland",),
        "cc-by": (
            r"cc by",
            r"creative commons attribution",
            r"creativecommons org licenses by",
        ),
        "public-domain": (
            r"released (in)?to the public domain",
            r"dedicated to the public domain",
            r"placed in(to)? the public domain",
            r"is in the public domain",
            r"public domain mark",
        ),
        "proprietary": (
            r"proprietary and confidential",
            r"end user licen[sc]e agreement",
            r"for internal use only",
        ),
        "non-commercial": (
            r"for (personal |educational )?non ?commercial (use|purposes) only",
        ),
        "reserved": (
            r"all rights reserved",
            r"alle rechte vorbehalten",
            r"tous droits réservés",
            r"todos los derechos reservados",
            r"todos os direitos reservados",
            r"tutti i diritti riservati",
            r"alle rechten voorbehouden",
        ),
    },
    Priority.MENTION: {
        "gpl": (r"gpl",),
        "lgpl": (r"lgpl",),
        "agpl": (r"agpl",),
        "gfdl": (r"gfdl",),
        "cddl": (r"cddl",),
        "eupl": (r"eupl",),
        "cecill": (r"cecill",),
        "creative-commons": (r"creative commons", r"some rights reserved"),
        "copyright": (r"copyright (c |© ?)?(19|20)\d\d",),
    },
}
