"""Regex rules for detecting licences and terms of use, in descending order of priority.

Each table row holds a label and a regular expression. Expressions match normalised text: lowercase words joined by
single spaces, with ASCII punctuation removed, so "GPL-3.0+" becomes `gpl 3 0`. Each expression marks one whole word,
with any alternatives, in angle brackets. This is the prefilter keyword: the rule is only evaluated on texts that
contain it. Names in braces are placeholders expanded from `PHRASE_PATTERNS`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

PHRASE_PATTERNS = {
    "license": r"licen[sc]e",
    "v": r"(?:version |ver |v ?)?",
    "under": r"(?:licen[sc]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?",
    "later": r"(?: 0)?(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "fsf": r"(?:as published by the free software foundation )?(?:either )?",
    "cc_version": r"(?: [1-4] [05])?",
    "nc": r"non ?commercial",
    "sa": r"share ?alike",
    "nd": r"no ?deriv(?:s|atives|ative works)",
    "apostrophe": r"(?: |’)",
    "french_by": r"(?:attribution|paternité)",
    "few": r"(?:[^ ]+ ){0,8}?",
    "many": r"(?:[^ ]+ ){0,150}?",
}

# SPDX identifiers and licence URLs.
_SPDX_ID_RULES = r"""
0bsd            spdx license identifier <0bsd>
afl-3           spdx license identifier <afl> 3 0
agpl-3          spdx license identifier <agpl> 3 0(?: only)?
agpl-3-or-later spdx license identifier <agpl> 3 0 or later
apache-2        <spdx> license identifier apache 2 0
artistic-2      <spdx> license identifier artistic 2 0
blue-oak-1      spdx license identifier <blueoak> 1 0 0
boost-1         spdx license identifier <bsl> 1 0
bsd-2-clause    <spdx> license identifier bsd 2 clause
bsd-3-clause    <spdx> license identifier bsd 3 clause
bsd-4-clause    <spdx> license identifier bsd 4 clause
busl-1.1        spdx license identifier <busl> 1 1
cc0             spdx license identifier <cc0> 1 0
cddl-1          spdx license identifier <cddl> 1 [01]
epl-1           spdx license identifier <epl> 1 0
epl-2           spdx license identifier <epl> 2 0
eupl            spdx license identifier <eupl> 1 [012]
gfdl            spdx license identifier <gfdl> 1 [123]
gpl-2           <spdx> license identifier gpl 2 0(?: only)?
gpl-2-or-later  <spdx> license identifier gpl 2 0 or later
gpl-3           <spdx> license identifier gpl 3 0(?: only)?
gpl-3-or-later  <spdx> license identifier gpl 3 0 or later
isc             spdx license identifier <isc>
lgpl-2.1        spdx license identifier <lgpl> 2 1(?: only| or later)?
lgpl-3          spdx license identifier <lgpl> 3 0(?: only| or later)?
mit             <spdx> license identifier mit
mit-0           <spdx> license identifier mit 0
mpl-2           spdx license identifier <mpl> 2 0
ofl-1.1         spdx license identifier <ofl> 1 1
unlicense       spdx license identifier <unlicense>
zlib            spdx license identifier <zlib>
agpl-3          gnu org licenses <agpl>(?: 3 0)?
apache-2        <apache> org licenses license 2 0
boost-1         <boost> org license 1 0 txt
bsd-2-clause    <opensource> org licenses? bsd 2 clause
bsd-3-clause    <opensource> org licenses? bsd 3 clause
cc-by           <creativecommons> org licenses by{cc_version}
cc-by-nc        <creativecommons> org licenses by nc{cc_version}
cc-by-nc-nd     <creativecommons> org licenses by (?:nc nd|nd nc){cc_version}
cc-by-nc-sa     <creativecommons> org licenses by nc sa{cc_version}
cc-by-nd        <creativecommons> org licenses by nd{cc_version}
cc-by-sa        <creativecommons> org licenses by sa{cc_version}
cc0             <creativecommons> org publicdomain zero(?: 1 0)?
public-domain   <creativecommons> org publicdomain mark(?: 1 0)?
epl-1           eclipse org legal <epl> v10
epl-2           eclipse org legal <epl> (?:2 0|v20)
gfdl            gnu org (?:licenses|copyleft) <fdl>
gpl-2           gnu org licenses (?:old licenses )?<gpl> 2 0
gpl-3           gnu org licenses <gpl> 3 0
lgpl-2.1        gnu org licenses (?:old licenses )?<lgpl> 2 1
lgpl-3          gnu org licenses <lgpl> 3 0
mit             <opensource> org licenses? mit(?: license)?
mpl-2           mozilla org (?:en us )?<mpl> 2 0
odbl            <opendatacommons> org licenses odbl
odc-by          <opendatacommons> org licenses by
pddl            <opendatacommons> org licenses pddl
ofl-1.1         scripts sil org <ofl>
ogl-uk          <nationalarchives> gov uk doc open government licence
unlicense       <unlicense> org
"""

# Sentences unique to the text of a single licence.
_LICENSE_TEXT_RULES = r"""
0bsd            distribute this software for any purpose with or without fee is <hereby> granted the software is
apache-2        each contributor <hereby> grants to you a perpetual worldwide non exclusive no charge royalty free
artistic-1      the copyright holder maintains some <semblance> of artistic control over the development of the package
beerware        you think this stuff is worth it you can buy me a <beer> in return
boost-1         permission is <hereby> granted free of charge to any person or organization obtaining a copy
bsd-2-clause    <redistribution> and use in source and binary forms with or without modification are permitted
bsd-3-clause    <redistribution> and use in source and binary forms {many}be used to endorse or promote products
bsd-4-clause    <redistribution> and use in source and binary forms {many}advertising materials {many}promote products
cc0             has <waived> all copyright and related or neighbou?ring rights
epl-1           the accompanying program is provided under the terms of this <eclipse> public license
fsf-permissive  copying and distribution of this file {few}are permitted in any medium without <royalty>
gfdl            with no <invariant> sections (?:with )?no front cover texts and (?:with )?no back cover texts
gpl-3           the gnu general public license is a free <copyleft> license for software and other kinds of works
agpl-3          the gnu <affero> general public license is a free copyleft license for software
hpnd            distribute this software and its documentation for any purpose and without fee is <hereby> granted
isc             distribute this software for any purpose with or without fee is <hereby> granted provided that
json            the software shall be used for good not <evil>
mit             permission is <hereby> granted free of charge to any person obtaining a copy of this software
mpl-2           this source code form is subject to the terms of the <mozilla> public license {v}2 0
mpl-1.1         the contents of this file are subject to the <mozilla> public license {v}1 1
ofl-1.1         permission is <hereby> granted free of charge to any person obtaining a copy of the font software
openssl         this product includes software developed by the <openssl> project
postgresql      for any purpose without fee and without a written agreement is <hereby> granted
unicode         to any person obtaining a copy of the <unicode> data files
unlicense       this is free and <unencumbered> software released into the public domain
zlib            altered source versions must be <plainly> marked as such
"""

# Licence notices: full licence names and "licensed under" statements.
_NOTICE_RULES = r"""
mit               under the <mit> license
apache-2          <apache> license version 2
cc-by-nc          cc by <nc>
afl-3             <academic> free {license}(?: {v}3(?: 0)?)?
agpl-3            (?:gnu )?<affero> general public {license}(?: {fsf}{v}3(?: 0)?)?
agpl-3-or-later   (?:gnu )?<affero> general public {license} {fsf}{v}3{later}
apache-1.1        <apache> (?:software )?{license} {v}1 1
apache-2          <apache> (?:software )?{license} {v}2(?: 0)?
apache-2          {under}<apache> {v}2(?: 0)?(?: {license})?
apsl              <apple> public source {license}
artistic-1        (?:perl )?<artistic> {license}(?: {v}1(?: 0)?)?
artistic-2        (?:perl )?<artistic> {license} {v}2(?: 0)?
blue-oak-1        blue <oak> model {license}
boost-1           <boost> software {license}
bsd-2-clause      (?:2 clause|two clause|simplified) <bsd>(?: {license})?
bsd-2-clause      <bsd> (?:2|two) clause(?: simplified)?(?: {license})?
bsd-2-clause      <freebsd> {license}
bsd-3-clause      (?:3 clause|three clause|new|modified|revised) <bsd> {license}
bsd-3-clause      <bsd> (?:3|three) clause(?: new or revised)?(?: {license})?
bsd-4-clause      (?:4 clause|four clause|original|old) <bsd> {license}
bsd-4-clause      <bsd> (?:4|four) clause(?: {license})?
bsd-clear         clear <bsd> {license}
0bsd              (?:zero|0) clause <bsd>(?: {license})?
0bsd              <bsd> (?:zero|0) clause(?: {license})?
busl-1.1          <business> source {license}
cc-by             creative <commons> attribution{cc_version}
cc-by-nc          creative <commons> attribution {nc}{cc_version}
cc-by-nc-nd       creative <commons> attribution {nc} {nd}{cc_version}
cc-by-nc-sa       creative <commons> attribution {nc} {sa}{cc_version}
cc-by-nd          creative <commons> attribution {nd}{cc_version}
cc-by-sa          creative <commons> attribution {sa}{cc_version}
cc-by             <cc> by [1-4] [05]
cc-by             {under}<cc> by(?! nc | nd | sa )
cc-by-nc-nd       cc by <nc> nd{cc_version}
cc-by-nc-sa       cc by <nc> sa{cc_version}
cc-by-nd          <cc> by nd{cc_version}
cc-by-sa          <cc> by sa{cc_version}
cc-by             creative commons <namensnennung>
cc-by-nc          (?:creative commons )?<namensnennung> (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nc-nd       (?:creative commons )?<namensnennung> nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa       (?:creative commons )?<namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nd          (?:creative commons )?<namensnennung> keine ?bearbeitung(?:en)?
cc-by-sa          (?:creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc          creative <commons> {french_by} pas d{apostrophe}utilisation commerciale
cc-by-nc-nd       creative <commons> {french_by} pas d{apostrophe}utilisation commerciale pas de modification
cc-by-nc-sa       creative <commons> {french_by} pas d{apostrophe}utilisation commerciale partage
cc-by-nd          creative <commons> {french_by} pas de modification
cc-by-sa          creative <commons> {french_by} partage (?:dans les mêmes conditions|à l{apostrophe}identique)
cc-by             creative <commons> (?:atribución|reconocimiento)
cc-by-nc          creative <commons> (?:atribución|reconocimiento) no ?comercial
cc-by-nc-nd       creative <commons> (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?derivada|derivadas)
cc-by-nc-sa       creative <commons> (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nd          creative <commons> (?:atribución|reconocimiento) sin ?(?:obra ?derivada|derivadas)
cc-by-sa          creative <commons> (?:atribución|reconocimiento) compartir ?igual
cc0               (?:creative commons )?<cc0> (?:1 0(?: universal)?|{license}|public domain dedication)
cc0               creative <commons> (?:zero|public domain dedication)
cddl-1            common development and <distribution> {license}
cdla-permissive   <community> data {license} agreement permissive
cdla-sharing      <community> data {license} agreement sharing
cecill            <cecill>(?: [bc])? (?:free software )?{license}
cecill            licence <cecill>(?: [bc])?
cpal-1            common public <attribution> {license}
cpl-1             <common> public {license}
ecl-2             <educational> community {license}
elastic-2         <elastic> {license} {v}2(?: 0)?
epl-1             <eclipse> public {license}(?: {v}1(?: 0)?)?
epl-2             <eclipse> public {license} {v}2(?: 0)?
bsd-3-clause      <eclipse> distribution {license}
etalab            licence <ouverte> (?:open licence|etalab|{v}[12] 0)
eupl              <european> union public {license}
dl-de             <datenlizenz> deutschland
free-art          free <art> {license}
free-art          licence art <libre>
gfdl              <gnu> free documentation {license}
gfdl              <gnu> lizenz für freie dokumentation
gpl-1             <gnu> general public {license} {fsf}{v}1(?: 0)?
gpl-2             <gnu> general public {license} (?:gpl )?{fsf}{v}2(?: 0)?
gpl-2-or-later    <gnu> general public {license} (?:gpl )?{fsf}{v}2{later}
gpl-3             <gnu> general public {license} (?:gpl )?{fsf}{v}3(?: 0)?
gpl-3-or-later    <gnu> general public {license} (?:gpl )?{fsf}{v}3{later}
hippocratic       <hippocratic> {license}
ipl-1             <ibm> public {license}
isc               <isc> {license}
lgpl-2            <gnu> library general public {license}
lgpl-2.1          (?:gnu )?<lesser> general public {license} (?:lgpl )?{fsf}{v}2 1
lgpl-3            (?:gnu )?<lesser> general public {license} (?:lgpl )?{fsf}{v}3(?: 0)?
lppl              <latex> project public {license}
mit               {under}<mit>(?: style| x11| expat)? {license}
mit               <expat|x11> {license}
mit               unter der mit <lizenz>
mit               <sous> (?:la )?licence mit
mit               bajo (?:la )?<licencia> mit
mit-0             <mit> no attribution(?: {license})?
mpl-1.1           <mozilla> public {license} {v}1 1
mpl-2             <mozilla> public {license} {v}2(?: 0)?
ms-pl             <microsoft> public {license}
ms-rl             <microsoft> reciprocal {license}
mulan-2           <mulan> (?:psl|permissive software {license}) {v}2
ncsa              university of illinois <ncsa> open source {license}
odbl              open <database> {license}
odc-by            open data <commons> attribution {license}
ofl-1.1           (?:sil )?open <font> {license}
ogl-canada        open <government> {license} canada
ogl-uk            open <government> {license}(?: {v}[123] 0)?
open-publication  open <publication> {license}
open-rail         <openrail|rail> (?:m )?{license}
openldap          <openldap> public {license}
osl               open <software> {license} {v}[123]
pddl              public domain <dedication> and {license}
php               <php> {license} {v}3
polyform          <polyform> (?:noncommercial|strict|shield|perimeter|small business|free trial) {license}
postgresql        <postgresql> {license}
python-2          <python> software foundation {license}
qpl               q public <license|licence>
ruby              {under}<ruby>(?: s)? {license}
sleepycat         <sleepycat> (?:public )?{license}
sspl              <server> side public {license}
unlicense         {under}<unlicense>
upl-1             universal <permissive> {license}
vim               <vim> {license}
w3c               <w3c> (?:software|document|software and document) (?:notice and )?{license}
zlib              <zlib>(?: libpng)? {license}
zpl               <zope> public {license}
perl              under the same terms as <perl>(?: 5)? itself
"""

# Terms of use that waive or reserve rights without naming a licence.
_TERMS_RULES = r"""
all-rights-reserved  all rights <reserved>
all-rights-reserved  alle rechte <vorbehalten>
all-rights-reserved  tous <droits> r(?:é|e|É)serv(?:é|e|É)s
all-rights-reserved  todos los derechos <reservados>
all-rights-reserved  todos os direitos <reservados>
all-rights-reserved  tutti i diritti (?:sono )?<riservati>
all-rights-reserved  alle rechten <voorbehouden>
all-rights-reserved  <wszelkie> prawa zastrzeżone
no-ai-training       (?:may|must|shall) not be used (?:to|for) <train|training> {few}(?:ai|intelligence|models)
no-ai-training       text and data <mining> {few}(?:is prohibited|are prohibited|is not permitted|are reserved)
no-derivatives       no <derivative> works (?:are )?(?:allowed|permitted)
no-redistribution    (?:may|must|shall) not be {few}<reproduced|redistributed|republished>
no-redistribution    no part of this {few}may be <reproduced>
no-redistribution    <unauthorized|unauthorised> (?:copying|reproduction|distribution) {few}is (?:strictly )?prohibited
non-commercial       for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only
non-commercial       for (?:personal (?:and )?)?<noncommercial> (?:use|purposes) only
non-commercial       <commercial> use is (?:strictly )?(?:prohibited|forbidden|not permitted|not allowed)
proprietary          <proprietary> and confidential
proprietary          confidential and <proprietary>
proprietary          end user <license|licence> agreement
public-domain        (?:released|placed|dedicated|put) (?:in|into|to) the public <domain>
public-domain        this (?:work|file|code|text|image|software|document) is in the public <domain>
public-domain        (?:dieses werk|dieser text) ist <gemeinfrei>
research-only        for (?:academic |non commercial )?<research> (?:use|purposes) only
"""

# Bare licence names, which may only mention a licence rather than apply it.
_MENTION_RULES = r"""
agpl-3            <agpl|agplv3|agpl3>
apache            <apache> (?:software )?{license}
bsd               <bsd>(?: style| like)? {license}d?
cc0               <cc0>
cddl-1            <cddl>
creative-commons  creative <commons>
eupl              <eupl>
gfdl              <gfdl>
gpl               <gnu> (?:general public {license}|gpl)
gpl               licence publique générale <gnu>
gpl               licencia pública general (?:de )?<gnu>
gpl-2             <gplv2|gpl2>
gpl-2             (?:gnu )?<gpl> {v}2(?: 0)?
gpl-3             <gplv3|gpl3>
gpl-3             (?:gnu )?<gpl> {v}3(?: 0)?
lgpl              (?:gnu )?<lesser> general public {license}
lgpl              <lgpl>
lgpl-2.1          <lgpl> {v}2 1
lgpl-2.1          <lgplv2> 1
lgpl-3            <lgplv3|lgpl3>
lgpl-3            <lgpl> {v}3(?: 0)?
mit               mit <license|licence|licensed>
mpl               <mozilla> public {license}
mpl-2             <mpl> {v}2(?: 0)?
odbl              <odbl>
wtfpl             <wtfpl>
"""


@dataclass(frozen=True)
class Rule:
    """A licence detection rule.

    `signature` uses the syntax described in the module docstring. `priority`, from 0 to 1, is the confidence that a
    match states the document's licence terms.
    """

    label: str
    signature: str
    priority: float

    @property
    def keywords(self) -> list[str]:
        keyword_groups = re.findall(r"<([\w|]+)>", self.signature)
        if len(keyword_groups) != 1:
            raise ValueError(
                f"a signature needs exactly one keyword in angle brackets: {self.signature!r}"
            )
        return keyword_groups[0].split("|")

    @property
    def pattern(self) -> str:
        expanded = re.sub(
            r"\{([a-z_]+)\}", lambda match: PHRASE_PATTERNS[match[1]], self.signature
        )
        return re.sub(r"<([\w|]+)>", r"(?:\1)", expanded)


RULES = tuple(
    Rule(*line.split(maxsplit=1), priority)
    for priority, table in (
        (1.0, _SPDX_ID_RULES),
        (0.95, _LICENSE_TEXT_RULES),
        (0.9, _NOTICE_RULES),
        (0.7, _TERMS_RULES),
        (0.5, _MENTION_RULES),
    )
    for line in table.strip().splitlines()
)
