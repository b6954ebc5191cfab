"""Signatures of licences, in order of priority.

They are written for texts in lower case whose words are joined by single spaces, so ``2.0``
reads ``2 0``.  A signature is tried only where its keyword stands in the text.
"""

from __future__ import annotations

from typing import NamedTuple

#: What kind of signature a rule is; the first that covers a place wins.
TAG, TEXT, VERSION, NAME = range(4)


class Rule(NamedTuple):
    label: str
    kind: int
    keyword: str
    pattern: str


#: Phrases of licence texts: label, keyword, pattern.
_TEXTS = """
mit             | granted      | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0           | granted      | permission is hereby granted free of charge to any person obtaining a copy of this software .{0,400}? to do so the software is provided as is
x11             | advertising  | except as contained in this notice the name of .{1,80}? shall not be used in advertising
isc             | granted      | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd            | granted      | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
hpnd            | granted      | permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted
postgresql      | granted      | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
bsd-2-clause    | binary       | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause    | endorse      | neither the name of .{1,120}? (?:may|nor the names of its contributors may) be used to endorse or promote products
bsd-4-clause    | advertising  | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
zlib            | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0         | executable   | .{0,60}? in the form of machine executable object code generated by a source language processor
apache-2.0      | apache       | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-1.1      | apache       | this product includes software developed by the apache software foundation
gpl-2.0-or-later | gnu         | (?:under the terms of )?the gnu general public license as published by the free software foundation either version 2 (?:of the license )?or (?:at your option )?any later version
gpl-3.0-or-later | gnu         | (?:under the terms of )?the gnu general public license as published by the free software foundation either version 3 (?:of the license )?or (?:at your option )?any later version
gpl-2.0-only    | gnu          | the gnu general public license version 2 as published by the free software foundation
gpl-2.0-only    | gnu          | the gnu general public license as published by the free software foundation version 2 of the license
lgpl-2.1-or-later | gnu        | the gnu lesser general public license as published by the free software foundation either version 2 1 (?:of the license )?or (?:at your option )?any later version
lgpl-3.0-or-later | gnu        | the gnu lesser general public license as published by the free software foundation either version 3 (?:of the license )?or (?:at your option )?any later version
lgpl-2.0-or-later | gnu        | the gnu library general public license as published by the free software foundation either version 2 (?:of the license )?or (?:at your option )?any later version
agpl-3.0-or-later | gnu        | the gnu affero general public license as published by the free software foundation either version 3 (?:of the license )?or (?:at your option )?any later version
gpl-3.0         | copyleft     | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0         | freedom      | the licenses for most software are designed to take away your freedom to share and change it
gfdl-1.3        | invariant    | under the terms of the gnu free documentation license version 1 3 or any later version .{0,80}? with no invariant sections
gfdl-1.2        | invariant    | under the terms of the gnu free documentation license version 1 2 or any later version .{0,80}? with no invariant sections
mpl-2.0         | mozilla      | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1         | mozilla      | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0         | eclipse      | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
epl-2.0         | eclipse      | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v ?)?2 0
cddl-1.0        | cddl         | the contents of this file are subject to the terms of the common development and distribution license
artistic-2.0    | artistic     | everyone is permitted to copy and distribute verbatim copies of this license document .{0,60}? the artistic license 2 0
unlicense       | unencumbered | this is free and unencumbered software released into the public domain
wtfpl           | fuck         | do what the fuck you want to public license
beerware        | beer         | if we meet some day and you think this stuff is worth it you can buy me a beer in return
cc0-1.0         | waive        | .{0,60}? has waived all copyright and related or neighboring rights
ofl-1.1         | font         | this font software is licensed under the sil open font license version 1 1
ncsa            | illinois     | university of illinois ncsa open source license
json            | evil         | the software shall be used for good not evil
psf-2.0         | python       | python software foundation license version 2
openssl         | openssl      | this product includes software developed by the openssl project
ms-pl           | microsoft    | this license governs use of the accompanying software if you use the software you accept this license
curl            | granted      | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
unicode-dfs-2016 | unicode     | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
odbl-1.0        | database     | this .{1,80}? is made available under the open database license
proprietary     | confidential | (?:confidential and proprietary|proprietary and confidential)
proprietary     | unauthorized | unauthorized (?:copying|use|reproduction|distribution) of (?:this|the) (?:file|software|material|document|work)
"""

#: Names with their version: label, keyword, pattern.
_VERSIONS = """
apache-2.0      | apache       | apache (?:software )?(?:foundation )?(?:public )?licen[sc]e (?:version |v )?(?:2|v2)(?: 0)?
apache-2.0      | apache       | apache (?:2|v2)(?: 0)?(?: licen[sc]e)?
apache-2.0      | apache       | apache org licenses license 2 0
apache-1.1      | apache       | apache (?:software )?licen[sc]e (?:version |v )?1 1
apache-1.0      | apache       | apache (?:software )?licen[sc]e (?:version |v )?1 0
gpl-1.0         | gnu          | gnu general public licen[sc]e (?:version |v )?(?:1|v1)(?: 0)?
gpl-2.0         | gnu          | gnu general public licen[sc]e (?:gpl )?(?:version |v )?(?:2|v2)(?: 0)?
gpl-3.0         | gnu          | gnu general public licen[sc]e (?:gpl )?(?:version |v )?(?:3|v3)(?: 0)?
gpl-2.0         | gpl          | gpl (?:version |v )?(?:2|v2)(?: 0)?
gpl-3.0         | gpl          | gpl (?:version |v )?(?:3|v3)(?: 0)?
gpl-2.0         | gplv2        | (?:gnu )?gplv2(?: 0)?
gpl-3.0         | gplv3        | (?:gnu )?gplv3(?: 0)?
gpl-2.0         | gnu          | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0         | gnu          | gnu org licenses gpl 3 0
lgpl-2.0        | gnu          | gnu library general public licen[sc]e (?:version |v )?(?:2|v2)(?: 0)?
lgpl-2.1        | gnu          | gnu lesser general public licen[sc]e (?:lgpl )?(?:version |v )?(?:2|v2) 1
lgpl-3.0        | gnu          | gnu lesser general public licen[sc]e (?:lgpl )?(?:version |v )?(?:3|v3)(?: 0)?
lgpl-2.1        | lgpl         | lgpl (?:version |v )?(?:2|v2) 1
lgpl-3.0        | lgpl         | lgpl (?:version |v )?(?:3|v3)(?: 0)?
lgpl-2.1        | lgplv2       | (?:gnu )?lgplv2 1
lgpl-3.0        | lgplv3       | (?:gnu )?lgplv3(?: 0)?
agpl-3.0        | gnu          | gnu affero general public licen[sc]e (?:agpl )?(?:version |v )?(?:3|v3)(?: 0)?
agpl-3.0        | agpl         | agpl (?:version |v )?(?:3|v3)(?: 0)?
agpl-3.0        | agplv3       | (?:gnu )?agplv3(?: 0)?
gfdl-1.1        | documentation | gnu free documentation licen[sc]e (?:version |v )?1 1
gfdl-1.2        | documentation | gnu free documentation licen[sc]e (?:version |v )?1 2
gfdl-1.3        | documentation | gnu free documentation licen[sc]e (?:version |v )?1 3
mpl-1.0         | mozilla      | mozilla public licen[sc]e (?:version |v )?1 0
mpl-1.1         | mozilla      | mozilla public licen[sc]e (?:version |v )?1 1
mpl-2.0         | mozilla      | mozilla public licen[sc]e (?:version |v )?(?:2|v2)(?: 0)?
mpl-2.0         | mpl          | mpl (?:version |v )?(?:2|v2)(?: 0)?
mpl-2.0         | mozilla      | mozilla org mpl 2 0
epl-1.0         | eclipse      | eclipse public licen[sc]e (?:version |v )?(?:1|v1)(?: 0)?
epl-2.0         | eclipse      | eclipse public licen[sc]e (?:version |v )?(?:2|v2)(?: 0)?
bsd-2-clause    | bsd          | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[sc]e)?
bsd-3-clause    | bsd          | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[sc]e)?
bsd-4-clause    | bsd          | (?:original bsd|old bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[sc]e)?
0bsd            | bsd          | (?:zero clause bsd|bsd zero clause|0 clause bsd)(?: licen[sc]e)?
artistic-1.0    | artistic     | artistic licen[sc]e (?:version |v )?1 0
artistic-2.0    | artistic     | artistic licen[sc]e (?:version |v )?2 0
cddl-1.0        | distribution | common development and distribution licen[sc]e (?:cddl )?(?:version |v )?1 0
cddl-1.1        | distribution | common development and distribution licen[sc]e (?:cddl )?(?:version |v )?1 1
cpl-1.0         | common       | common public licen[sc]e (?:version |v )?1 0
ipl-1.0         | ibm          | ibm public licen[sc]e (?:version |v )?1 0
bsl-1.0         | boost        | boost software licen[sc]e (?:version |v )?1 0
busl-1.1        | business     | business source licen[sc]e (?:version |v )?1 1
eupl-1.1        | european     | european union public licen[sc]e (?:version |v )?1 1
eupl-1.2        | european     | european union public licen[sc]e (?:version |v )?1 2
osl-3.0         | open         | open software licen[sc]e (?:version |v )?3 0
afl-3.0         | academic     | academic free licen[sc]e (?:version |v )?3 0
ofl-1.1         | font         | (?:sil )?open font licen[sc]e (?:version |v )?1 1
php-3.01        | php          | php licen[sc]e (?:version |v )?3 01
psf-2.0         | psf          | psf licen[sc]e (?:version |v )?2
cecill-2.1      | cecill       | cecill (?:licen[sc]e )?(?:version |v )?2 1
zpl-2.1         | zope         | zope public licen[sc]e (?:version |v )?2 1
sspl-1.0        | server       | server side public licen[sc]e (?:version |v )?1
elastic-2.0     | elastic      | elastic licen[sc]e (?:version |v )?(?:2|v2)(?: 0)?
polyform-nc-1.0 | polyform     | polyform noncommercial licen[sc]e (?:version |v )?1 0 0
odbl-1.0        | database     | (?:odc )?open database licen[sc]e (?:odbl )?(?:version |v )?1 0
odc-by-1.0      | attribution  | open data commons attribution licen[sc]e (?:version |v )?1 0
ogl-uk-3.0      | government   | open government licen[sc]e (?:version |v )?(?:3|v3)(?: 0)?
cc0-1.0         | cc0          | cc0 1 0(?: universal)?
cc0-1.0         | creativecommons | creativecommons org publicdomain zero 1 0
llama-2         | llama        | llama 2 community licen[sc]e
llama-3         | llama        | llama 3 community licen[sc]e
"""

#: Names without a version: label, keyword, pattern.
_NAMES = """
mit             | mit          | mit(?: x11| expat| style)? licen[sc]ed?
mit             | mit          | (?:licen[sc]ed?|released|available|distributed) under (?:the )?(?:terms of (?:the )?)?mit
mit             | opensource   | opensource org licenses mit(?: license(?: php)?)?
mit             | expat        | expat licen[sc]e
x11             | x11          | x11 licen[sc]e
apache          | apache       | apache (?:software |public )?licen[sc]ed?
bsd             | bsd          | bsd(?: style| type)? licen[sc]ed?
bsd             | bsd          | (?:licen[sc]ed?|released|available|distributed) under (?:the )?(?:terms of (?:the )?)?bsd
isc             | isc          | isc licen[sc]ed?
gpl             | general      | (?:gnu )?general public licen[sc]e
gpl             | gpl          | (?:gnu )?gpl(?: licen[sc]ed?)?
lgpl            | general      | (?:gnu )?(?:lesser|library) general public licen[sc]e
lgpl            | lgpl         | (?:gnu )?lgpl(?: licen[sc]ed?)?
agpl            | affero       | (?:gnu )?affero general public licen[sc]e
agpl            | agpl         | (?:gnu )?agpl(?: licen[sc]ed?)?
gfdl            | documentation | (?:gnu )?free documentation licen[sc]e
gfdl            | gfdl         | gfdl
mpl             | mozilla      | mozilla public licen[sc]e
epl             | eclipse      | eclipse public licen[sc]e
edl             | eclipse      | eclipse distribution licen[sc]e
cddl            | cddl         | cddl(?: licen[sc]e)?
cpl             | common       | common public licen[sc]e
artistic        | artistic     | artistic licen[sc]e
zlib            | zlib         | zlib(?: libpng)? licen[sc]e
libpng          | libpng       | libpng licen[sc]e
bsl-1.0         | boost        | boost (?:software )?licen[sc]e
busl            | business     | business source licen[sc]e
unlicense       | unlicense    | (?:the )?unlicense
wtfpl           | wtfpl        | wtfpl
beerware        | beerware     | beerware
postgresql      | postgresql   | postgresql licen[sc]e
psf             | python       | python (?:software foundation )?licen[sc]e
php             | php          | php licen[sc]e
ruby            | ruby         | ruby licen[sc]e
perl            | perl         | (?:under the same terms as|same terms as) perl(?: itself)?
openssl         | openssl      | openssl licen[sc]e
ofl             | font         | (?:sil )?open font licen[sc]e
ms-pl           | microsoft    | microsoft public licen[sc]e
ms-rl           | microsoft    | microsoft reciprocal licen[sc]e
eupl            | eupl         | eupl
cecill          | cecill       | cecill
osl             | open         | open software licen[sc]e
afl             | academic     | academic free licen[sc]e
zpl             | zope         | zope public licen[sc]e
sspl            | server       | server side public licen[sc]e
elastic         | elastic      | elastic licen[sc]e
commons-clause  | clause       | commons clause(?: licen[sc]e condition)?
odbl            | database     | open database licen[sc]e
pddl            | dedication   | public domain dedication and licen[sc]e
ogl-uk          | government   | open government licen[sc]e
w3c             | w3c          | w3c (?:software |document )(?:notice and )?licen[sc]e
openrail        | openrail     | (?:creative ml |bigscience )?openrail(?: m)?
cc0             | cc0          | cc0
public-domain   | domain       | (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
creative-commons | creative    | creative commons(?: licen[sc]e)?
proprietary     | rights       | all rights reserved
"""

#: Conditions of the Creative Commons licences, by their short names.
_CONDITIONS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
_CREATIVE = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CREATIVE_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _creative_commons() -> list[Rule]:
    """Short names, full names and addresses of every licence, with and without a version."""
    rules = []
    for version in (*_CREATIVE_VERSIONS, ""):
        for short in _CREATIVE:
            label = "-".join(["cc", *short.split(), *([version] if version else [])])
            number = f" {version.replace('.', ' ')}" if version else ""
            full = " ".join(_CONDITIONS[c] for c in short.split())
            kind = VERSION if version else NAME
            rules += [
                Rule(label, kind, "cc", f"cc {short}{number}"),
                Rule(label, kind, "creative", f"creative commons {full}{number}"),
                Rule(label, kind, "creativecommons", f"creativecommons org licenses {short}{number}"),
            ]
    return rules


def _read(table: str, kind: int) -> list[Rule]:
    rows = [[cell.strip() for cell in line.split(" | ", 2)] for line in table.strip().splitlines()]
    return [Rule(label, kind, keyword, pattern) for label, keyword, pattern in rows]


def license_rules() -> list[Rule]:
    """All rules, those that win over others first."""
    written = _read(_TEXTS, TEXT) + _read(_VERSIONS, VERSION) + _read(_NAMES, NAME) + _creative_commons()
    labels = dict.fromkeys(r.label for r in written if r.label not in ("proprietary", "public-domain", "creative-commons"))
    tags = [Rule(label, TAG, "spdx", f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}") for label in labels]
    return sorted(tags + written, key=lambda r: r.kind)
