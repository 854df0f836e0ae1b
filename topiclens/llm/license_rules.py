"""Signatures of licences in running text.

Patterns describe normalized words: letters and digits, one space between
them, in any case. ``2.0`` reads ``2 0``.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

# One licence a line: its SPDX identifier in lower case, a word that each match
# of its name holds, and its name.
NAMES = """
0bsd | bsd | (?:zero clause bsd|bsd zero clause) license
afl-2.1 | academic | academic free license (?:version |v )?2 1
afl-3.0 | academic | academic free license (?:version |v )?3(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public license(?: (?:version |v )?3(?: 0)?)?
apache-1.0 | apache | apache (?:software )?license (?:version |v )?1 0
apache-1.1 | apache | apache (?:software )?license (?:version |v )?1 1
apache-2.0 | apache | apache (?:software )?license (?:version |v )?2(?: 0)?
apsl-2.0 | apple | apple public source license(?: (?:version |v )?2(?: 0)?)?
artistic-1.0 | artistic | artistic license (?:version |v )?1(?: 0)?
artistic-2.0 | artistic | artistic license (?:version |v )?2(?: 0)?
beerware | beer | beer ware license
bsd-2-clause | bsd | (?:(?:simplified|freebsd) bsd|bsd 2 clause|2 clause bsd|two clause bsd) license
bsd-3-clause | bsd | (?:(?:new|modified|revised) bsd|bsd 3 clause|3 clause bsd|three clause bsd) license
bsd-4-clause | bsd | (?:(?:original|old) bsd|bsd 4 clause|4 clause bsd|four clause bsd) license
bsl-1.0 | boost | boost software license(?: (?:version |v )?1(?: 0)?)?
busl-1.1 | business | business source license(?: (?:version |v )?1 1)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?(?: public domain dedication| license)
cddl-1.0 | cddl | common development and distribution license cddl(?: (?:version |v )?1 0)?
cddl-1.1 | cddl | common development and distribution license cddl (?:version |v )?1 1
cecill-2.1 | cecill | cecill (?:free software )?license(?: agreement)?(?: (?:version |v )?2(?: 1)?)?
cecill-b | cecill | cecill b (?:free software )?license(?: agreement)?
cecill-c | cecill | cecill c (?:free software )?license(?: agreement)?
cpal-1.0 | attribution | common public attribution license(?: (?:version |v )?1(?: 0)?)?
cpl-1.0 | common | common public license(?: (?:version |v )?1(?: 0)?)?
curl | curl | curl license
ecl-2.0 | educational | educational community license(?: (?:version |v )?2(?: 0)?)?
efl-2.0 | eiffel | eiffel forum license(?: (?:version |v )?2(?: 0)?)?
elastic-2.0 | elastic | elastic license(?: (?:version |v )?2(?: 0)?)?
epl-1.0 | eclipse | eclipse public license (?:version |v )?1(?: 0)?
epl-2.0 | eclipse | eclipse public license (?:version |v )?2(?: 0)?
eupl-1.1 | european | european union public licen[cs]e (?:version |v )?1 1
eupl-1.2 | european | european union public licen[cs]e(?: (?:version |v )?1 2)?
ftl | freetype | freetype (?:project )?license
gfdl-1.2 | documentation | gnu free documentation license (?:version |v )?1 2
gfdl-1.3 | documentation | gnu free documentation license(?: (?:version |v )?1 3)?
gpl-1.0 | general | (?:gnu )?general public license (?:version |v )?1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public license (?:version |v )?2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public license (?:version |v )?3(?: 0)?
hpnd | historical | historical permission notice and disclaimer
ijg | jpeg | independent jpeg group license
imagemagick | imagemagick | imagemagick license
ipl-1.0 | ibm | ibm public license(?: (?:version |v )?1(?: 0)?)?
isc | isc | isc license
json | json | json license
lgpl-2.0 | library | (?:gnu )?library general public license(?: (?:version |v )?2(?: 0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: (?:version |v )?2 1)?
lgpl-3.0 | lesser | (?:gnu )?lesser general public license (?:version |v )?3(?: 0)?
libpng | libpng | libpng license
lppl-1.3c | latex | latex project public license(?: (?:version |v )?1 3c?)?
mit | mit | mit (?:open source |x11 )?licen[cs]e
mit-0 | mit | mit no attribution license
mpl-1.0 | mozilla | mozilla public license (?:version |v )?1 0
mpl-1.1 | mozilla | mozilla public license (?:version |v )?1 1
mpl-2.0 | mozilla | mozilla public license(?: (?:version |v )?2(?: 0)?)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
mulanpsl-2.0 | mulan | mulan permissive software license(?: (?:version |v )?2)?
nasa-1.3 | nasa | nasa open source agreement(?: (?:version |v )?1 3)?
ncsa | ncsa | (?:university of illinois )?ncsa open source license
npl-1.1 | netscape | netscape public license(?: (?:version |v )?1 1)?
odbl-1.0 | database | open (?:data commons open )?database license(?: (?:version |v )?1 0)?
odc-by-1.0 | commons | open data commons attribution license(?: (?:version |v )?1 0)?
ofl-1.1 | font | (?:sil )?open font license(?: (?:version |v )?1 1)?
ogl-uk-3.0 | government | open government licence(?: (?:version |v )?3(?: 0)?)?
openssl | openssl | openssl license
osl-3.0 | open | open software license(?: (?:version |v )?3(?: 0)?)?
pddl-1.0 | domain | public domain dedication and license(?: (?:version |v )?1 0)?
php-3.01 | php | php license(?: (?:version |v )?3 01)?
postgresql | postgresql | postgresql license
psf-2.0 | python | python (?:software foundation )?license(?: (?:version |v )?2)?
qpl-1.0 | q | q public license(?: (?:version |v )?1 0)?
rpl-1.5 | reciprocal | reciprocal public license(?: (?:version |v )?1 5)?
ruby | ruby | ruby license
sleepycat | sleepycat | sleepycat license
spl-1.0 | sun | sun public license(?: (?:version |v )?1 0)?
sspl-1.0 | server | server side public license(?: (?:version |v )?1)?
tcl | tcl | tcl tk license
unicode-3.0 | unicode | unicode license(?: (?:version |v )?3)?
unlicense | unlicense | (?:the )?unlicense
upl-1.0 | universal | universal permissive license(?: (?:version |v )?1 0)?
vim | vim | vim license
w3c | w3c | w3c software (?:notice and )?license
wtfpl | wtfpl | wtfpl(?: version 2)?
x11 | x11 | x11 license
zlib | zlib | zlib license
zpl-2.1 | zope | zope public license(?: (?:version |v )?2 1)?
"""

# The parts of Creative Commons licences, and their names.
COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Sentences of licence texts and notices: label, a word of each match, pattern.
TEXTS = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | acknowledgement | all advertising materials mentioning features or use of this software must display the following acknowledgement
gpl | redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license
gpl-2.0-or-later | later | general public license as published by the free software foundation either version 2 of the license or (?:at your option )?any later version
gpl-3.0-or-later | later | general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
apache-2.0 | compliance | you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0-1.0 | waived | has waived all copyright and related (?:or|and) neighboring rights to this work
public-domain | domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
all-rights-reserved | reserved | copyright (?:[^ ]+ ){1,8}all rights reserved
gpl | gpl | gnu gpl
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gplv3 | gplv3
lgpl-3.0 | lgplv3 | lgplv3
agpl-3.0 | agplv3 | agplv3
wtfpl | fuck | do what the fuck you want to public license
creative-commons | creative | creative commons licen[cs]e
proprietary | proprietary | proprietary (?:software )?licen[cs]e
"""

UNDER = "(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?"


class Rule(NamedTuple):
    """``keyword`` is a word that each match of ``pattern`` holds. ``weight``
    tells how surely a match means that the licence applies."""

    label: str
    keyword: str
    pattern: str
    weight: float


def _table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in text.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules, the more reliable first: identifiers, notices, sentences of
    licence texts, then bare names."""
    names = [(label, keyword, name) for label, keyword, name in _table(NAMES)]
    for (parts, long), version in product(COMMONS.items(), COMMONS_VERSIONS):
        number = version.replace(".", " ")
        names.append((f"cc-{parts}-{version}", "commons", f"creative commons {long} (?:licen[cs]e )?(?:version )?{number}"))
    rules = []
    for label, _, _ in names:
        words = re.sub("[^a-z0-9]+", " ", label)
        rules.append(Rule(label, "spdx", f"spdx license identifier {words}", 1.0))
        rules.append(Rule(label, words.split()[0], f"{UNDER}{words}", 0.9))
    rules += [Rule(label, keyword, UNDER + name, 0.9) for label, keyword, name in names]
    rules += [Rule(label, keyword, pattern, 0.8) for label, keyword, pattern in _table(TEXTS)]
    rules += [Rule(label, keyword, name, 0.6) for label, keyword, name in names]
    for parts, version in product(COMMONS, COMMONS_VERSIONS):
        words = f"cc {parts} {version}".replace("-", " ").replace(".", " ")
        rules.append(Rule(f"cc-{parts}-{version}", "cc", words, 0.6))
    return rules
