"""Signatures of software and content licences, most specific first.

Each line is ``label keyword pattern``.  Patterns run over a text's words in
lower case with one blank between them ("version 2 0"), so they hold no
punctuation; the keyword is a piece of text that every match contains.  When
detections overlap, the earlier line wins.
"""

RULES = r"""
agpl-3.0-only affero (?:gnu )?affero general public license (?:as published by the free software foundation )?version 3 only
agpl-3.0-or-later affero (?:gnu )?affero general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:of the license )?or (?:\(?at your option\)? )?any later version
agpl-3.0 affero (?:gnu )?affero general public licen[sc]e (?:v|version |v )?3(?: 0)?
agpl-3.0 agpl (?:gnu )?agpl ?v? ?3(?: 0)?(?: only| or later)?
agpl-1.0 affero affero general public licen[sc]e (?:v|version )?1(?: 0)?
agpl affero (?:gnu )?affero general public licen[sc]e
agpl agpl agpl
lgpl-2.1-or-later lesser (?:gnu )?lesser general public license (?:as published by the free software foundation )?(?:either )?version 2 1 (?:of the license )?or (?:at your option )?any later version
lgpl-3.0-or-later lesser (?:gnu )?lesser general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
lgpl-2.0-or-later library (?:gnu )?library general public license (?:as published by the free software foundation )?(?:either )?version 2 (?:of the license )?or (?:at your option )?any later version
lgpl-2.1 lesser (?:gnu )?lesser general public licen[sc]e (?:v|version )?2 1
lgpl-3.0 lesser (?:gnu )?lesser general public licen[sc]e (?:v|version )?3(?: 0)?
lgpl-2.0 library (?:gnu )?library general public licen[sc]e (?:v|version )?2(?: 0)?
lgpl-2.1 lgpl (?:gnu )?lgpl ?v? ?2 1(?: only| or later)?
lgpl-3.0 lgpl (?:gnu )?lgpl ?v? ?3(?: 0)?(?: only| or later)?
lgpl-2.0 lgpl (?:gnu )?lgpl ?v? ?2(?: 0)?(?: only| or later)?
lgpl lesser (?:gnu )?lesser general public licen[sc]e
lgpl library (?:gnu )?library general public licen[sc]e
lgpl lgpl lgpl
gpl-2.0-with-classpath-exception classpath (?:gnu )?(?:gpl|general public license)(?: v?2| version 2)?(?: 0)? with (?:the )?classpath exception
gpl-3.0-with-gcc-exception runtime (?:gnu )?(?:gpl|general public license)(?: v?3| version 3)?(?: 0)? with (?:the )?gcc runtime library exception
gpl-2.0-or-later general (?:gnu )?general public license (?:as published by the free software foundation )?(?:either )?version 2 (?:of the license )?or (?:at your option )?any later version
gpl-3.0-or-later general (?:gnu )?general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
gpl-2.0-only general (?:gnu )?general public license (?:as published by the free software foundation )?version 2 only
gpl-3.0-only general (?:gnu )?general public license (?:as published by the free software foundation )?version 3 only
gpl-1.0 general (?:gnu )?general public licen[sc]e (?:v|version )?1(?: 0)?
gpl-2.0 general (?:gnu )?general public licen[sc]e (?:v|version )?2(?: 0)?
gpl-3.0 general (?:gnu )?general public licen[sc]e (?:v|version )?3(?: 0)?
gpl-2.0 gpl (?:gnu )?gpl ?v? ?2(?: 0)?(?: only| or later)?
gpl-3.0 gpl (?:gnu )?gpl ?v? ?3(?: 0)?(?: only| or later)?
gpl-2.0 gnu www gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 gnu www gnu org licenses gpl 3 0
gfdl-1.1 documentation (?:gnu )?free documentation licen[sc]e (?:v|version )?1 1
gfdl-1.2 documentation (?:gnu )?free documentation licen[sc]e (?:v|version )?1 2
gfdl-1.3 documentation (?:gnu )?free documentation licen[sc]e (?:v|version )?1 3
gfdl documentation (?:gnu )?free documentation licen[sc]e
gfdl gfdl gfdl(?: 1 [123])?
apache-2.0-with-llvm-exception llvm apache (?:license )?(?:v|version )?2(?: 0)? with llvm exceptions?
apache-1.0 apache apache (?:software )?licen[sc]e (?:v|version )?1 0
apache-1.1 apache apache (?:software )?licen[sc]e (?:v|version )?1 1
apache-2.0 apache apache (?:software )?licen[sc]e (?:v|version )?2(?: 0)?
apache-2.0 apache apache 2(?: 0)? licen[sc]ed?
apache-2.0 apache www apache org licenses license 2 0
apache-2.0 apache spdx license identifier apache 2 0
cc-by-nc-nd-1.0 creativecommons creativecommons org licenses by nd nc 1 0
cc-by-nc-sa-1.0 creativecommons creativecommons org licenses by nc sa 1 0
cc-by-nc-sa-2.0 creativecommons creativecommons org licenses by nc sa 2 0
cc-by-nc-sa-2.5 creativecommons creativecommons org licenses by nc sa 2 5
cc-by-nc-sa-3.0 creativecommons creativecommons org licenses by nc sa 3 0
cc-by-nc-sa-4.0 creativecommons creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-2.0 creativecommons creativecommons org licenses by nc nd 2 0
cc-by-nc-nd-3.0 creativecommons creativecommons org licenses by nc nd 3 0
cc-by-nc-nd-4.0 creativecommons creativecommons org licenses by nc nd 4 0
cc-by-nc-2.0 creativecommons creativecommons org licenses by nc 2 0
cc-by-nc-3.0 creativecommons creativecommons org licenses by nc 3 0
cc-by-nc-4.0 creativecommons creativecommons org licenses by nc 4 0
cc-by-nd-2.0 creativecommons creativecommons org licenses by nd 2 0
cc-by-nd-3.0 creativecommons creativecommons org licenses by nd 3 0
cc-by-nd-4.0 creativecommons creativecommons org licenses by nd 4 0
cc-by-sa-2.0 creativecommons creativecommons org licenses by sa 2 0
cc-by-sa-3.0 creativecommons creativecommons org licenses by sa 3 0
cc-by-sa-4.0 creativecommons creativecommons org licenses by sa 4 0
cc-by-2.0 creativecommons creativecommons org licenses by 2 0
cc-by-3.0 creativecommons creativecommons org licenses by 3 0
cc-by-4.0 creativecommons creativecommons org licenses by 4 0
cc0-1.0 creativecommons creativecommons org publicdomain zero 1 0
cc-by-nc-sa-3.0 noncommercial (?:creative commons )?attribution non ?commercial share ?alike 3 0(?: unported| international)?
cc-by-nc-sa-4.0 noncommercial (?:creative commons )?attribution non ?commercial share ?alike 4 0(?: international)?
cc-by-nc-nd-3.0 noncommercial (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s? 3 0(?: unported)?
cc-by-nc-nd-4.0 noncommercial (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s? 4 0(?: international)?
cc-by-nc-3.0 noncommercial (?:creative commons )?attribution non ?commercial 3 0(?: unported)?
cc-by-nc-4.0 noncommercial (?:creative commons )?attribution non ?commercial 4 0(?: international)?
cc-by-nd-3.0 attribution (?:creative commons )?attribution no ?deriv(?:ative)?s? 3 0(?: unported)?
cc-by-nd-4.0 attribution (?:creative commons )?attribution no ?deriv(?:ative)?s? 4 0(?: international)?
cc-by-sa-3.0 attribution (?:creative commons )?attribution share ?alike 3 0(?: unported)?
cc-by-sa-4.0 attribution (?:creative commons )?attribution share ?alike 4 0(?: international)?
cc-by-2.5 attribution creative commons attribution 2 5(?: generic)?
cc-by-3.0 attribution creative commons attribution 3 0(?: unported)?
cc-by-4.0 attribution creative commons attribution 4 0(?: international)?
cc-by-nc-sa-4.0 cc cc by nc sa 4 0
cc-by-nc-sa-3.0 cc cc by nc sa 3 0
cc-by-nc-sa cc cc by nc sa
cc-by-nc-nd-4.0 cc cc by nc nd 4 0
cc-by-nc-nd-3.0 cc cc by nc nd 3 0
cc-by-nc-nd cc cc by nc nd
cc-by-nc-4.0 cc cc by nc 4 0
cc-by-nc-3.0 cc cc by nc 3 0
cc-by-nc cc cc by nc
cc-by-nd-4.0 cc cc by nd 4 0
cc-by-nd cc cc by nd
cc-by-sa-4.0 cc cc by sa 4 0
cc-by-sa-3.0 cc cc by sa 3 0
cc-by-sa cc cc by sa
cc-by-4.0 cc cc by 4 0
cc-by-3.0 cc cc by 3 0
cc0-1.0 cc0 cc0(?: 1 0)?(?: universal)?
cc0-1.0 universal creative commons (?:zero|0) (?:v?1 0 )?universal(?: public domain dedication)?
creative-commons creative (?:licen[sc]ed under|under) (?:a |the )?creative commons licen[sc]e
bsd-4-clause advertising all advertising materials mentioning features or use of this software must display
bsd-4-clause clause bsd 4 clause(?: original)?(?: license)?
bsd-4-clause clause (?:4|four) clause bsd(?: license)?
bsd-3-clause-clear clear (?:bsd 3 clause clear|clear bsd)(?: license)?
bsd-3-clause clause bsd 3 clause(?: new or revised)?(?: license)?
bsd-3-clause clause (?:3|three) clause bsd(?: license)?
bsd-3-clause endorse neither the names? of .{1,200}? may be used to endorse or promote products derived from this software
bsd-3-clause bsd (?:new|modified|revised) bsd license
bsd-2-clause-patent patent bsd 2 clause plus patent(?: license)?
bsd-2-clause clause bsd 2 clause(?: simplified)?(?: license)?
bsd-2-clause clause (?:2|two) clause bsd(?: license)?
bsd-2-clause bsd (?:simplified|freebsd) bsd license
0bsd bsd (?:0bsd|zero clause bsd|bsd zero clause)(?: license)?
bsd redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd bsd bsd (?:style )?licen[sc]ed?
mit-0 attribution mit no attribution(?: license)?
mit permission permission is hereby granted free of charge to any person obtaining a copy of this software
mit opensource opensource org licenses mit
mit mit (?:released|licen[sc]ed|distributed|available) under (?:the )?(?:terms of the )?mit(?: license)?
mit mit spdx license identifier mit
mit expat expat licen[sc]e
x11 x11 x11 licen[sc]e
isc permission permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc isc isc licen[sc]ed?
mpl-2.0-no-copyleft-exception incompatible this source code form is incompatible with secondary licenses
mpl-1.0 mozilla mozilla public licen[sc]e (?:v|version )?1 0
mpl-1.1 mozilla mozilla public licen[sc]e (?:v|version )?1 1
mpl-2.0 mozilla mozilla public licen[sc]e (?:v|version )?2(?: 0)?
mpl-2.0 mozilla mozilla org mpl 2 0
mpl mozilla mozilla public licen[sc]e
mpl-2.0 mpl mpl ?v? ?2(?: 0)?
mpl-1.1 mpl mpl ?v? ?1 1
epl-1.0 eclipse eclipse public licen[sc]e (?:v|version |v )?1(?: 0)?
epl-2.0 eclipse eclipse public licen[sc]e (?:v|version |v )?2(?: 0)?
epl eclipse eclipse public licen[sc]e
epl-2.0 epl epl ?v? ?2 0
epl-1.0 epl epl ?v? ?1 0
edl-1.0 eclipse eclipse distribution licen[sc]e(?: v?1 0| version 1 0)?
eupl-1.1 european european union public licen[sc]e (?:v|version |v )?1 1
eupl-1.2 european european union public licen[sc]e (?:v|version |v )?1 2
eupl european european union public licen[sc]e
eupl-1.2 eupl eupl ?v? ?1 2
cddl-1.1 common common development and distribution licen[sc]e (?:v|version )?1 1
cddl-1.0 common common development and distribution licen[sc]e(?: version 1 0| 1 0)?
cddl cddl cddl(?: 1 [01])?
cpl-1.0 common common public licen[sc]e(?: version 1 0| 1 0)?
ipl-1.0 ibm ibm public licen[sc]e(?: version 1 0| 1 0)?
artistic-1.0 artistic artistic licen[sc]e (?:v|version )?1(?: 0)?
artistic-2.0 artistic artistic licen[sc]e (?:v|version )?2(?: 0)?
artistic artistic artistic licen[sc]e
artistic-perl perl (?:under )?the same terms as perl(?: 5)?(?: itself)?
bsl-1.0 boost boost software licen[sc]e(?: version 1 0| 1 0)?
busl-1.1 business business source licen[sc]e(?: version 1 1| 1 1)?
sspl-1.0 server server side public licen[sc]e(?: version 1| v?1)?
elastic-2.0 elastic elastic licen[sc]e(?: version 2 0| 2 0)?
commons-clause clause commons clause(?: license condition)?(?: v1 0)?
unlicense unencumbered this is free and unencumbered software released into the public domain
unlicense unlicense (?:the )?unlicense(?: org)?
wtfpl wtfpl wtfpl
wtfpl want do what the fuck you want to public license
public-domain domain (?:released|placed|dedicated|is) (?:into|in|to) the public domain
pddl-1.0 domain (?:open data commons )?public domain dedication and licen[sc]e
odbl-1.0 database open (?:data commons open )?database licen[sc]e(?: v?1 0)?
odc-by-1.0 commons open data commons attribution licen[sc]e(?: v?1 0)?
ogl-uk-3.0 government open government licen[sc]e (?:v|version )?3(?: 0)?
ogl-uk-2.0 government open government licen[sc]e (?:v|version )?2(?: 0)?
ogl-uk government open government licen[sc]e
etalab-2.0 etalab (?:etalab )?(?:licence ouverte|open licence)? ?etalab(?: 2 0)?
zlib zlib zlib licen[sc]e
zlib implied this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng libpng libpng licen[sc]e
openssl openssl openssl (?:and ssleay )?licen[sc]e
curl curl curl licen[sc]e
python-2.0 python python software foundation licen[sc]e(?: version 2)?
python-2.0 psf psf licen[sc]e(?: 2 0)?
ruby ruby ruby licen[sc]e
php-3.01 php php licen[sc]e (?:v|version )?3 0?1
php php php licen[sc]e
w3c w3c w3c (?:software (?:notice and )?)?licen[sc]e
afl-3.0 academic academic free licen[sc]e(?: v?3 0| version 3 0)?
osl-3.0 open open software licen[sc]e(?: v?3 0| version 3 0)?
ofl-1.1 font sil open font licen[sc]e(?: version 1 1| 1 1)?
ecl-2.0 educational educational community licen[sc]e(?: version 2 0| 2 0)?
upl-1.0 universal universal permissive licen[sc]e(?: version 1 0| 1 0)?
ncsa illinois university of illinois ncsa open source licen[sc]e
postgresql postgresql postgresql licen[sc]e
ms-pl microsoft microsoft public licen[sc]e
ms-rl microsoft microsoft reciprocal licen[sc]e
cecill-2.1 cecill cecill (?:free software licen[sc]e agreement )?(?:v|version )?2 1
cecill-b cecill cecill b
cecill-c cecill cecill c
cecill cecill cecill
mulan-psl-2.0 mulan mulan psl(?: v2| 2 0| version 2)?
qpl-1.0 public q public licen[sc]e(?: version 1 0| 1 0)?
sleepycat sleepycat sleepycat licen[sc]e
vim vim vim licen[sc]e
tcl tcl tcl tk licen[sc]e
unicode-dfs unicode unicode (?:inc )?licen[sc]e agreement(?: data files and software)?
nposl-3.0 profit non profit open software licen[sc]e(?: 3 0)?
lppl-1.3c latex latex project public licen[sc]e(?: version 1 3c?| 1 3c?)?
beerware beer (?:the )?beer ware licen[sc]e
json good the software shall be used for good not evil
openrail-m openrail (?:creativeml |bigscience |bigcode )?openrail(?: m)?(?: license)?
llama community llama [23](?: [0-9])? community licen[sc]e(?: agreement)?
proprietary proprietary (?:proprietary and confidential|confidential and proprietary)
all-rights-reserved reserved all rights reserved
"""
