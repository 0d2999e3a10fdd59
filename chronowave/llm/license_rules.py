"""Signature rules for license detection.

Each rule is one line with a label, a keyword and a regular expression. The regex is matched on word
boundaries against normalized text (lowercased, punctuation removed, single spaces between words),
so "Apache-2.0" becomes "apache 2 0". The keyword is a prefilter: the regex only runs on texts that
contain it, so it must appear as a word in every match. Rules are grouped by strength of evidence.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Its matches are suppressed by enclosing ones of equal or higher ``priority``."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


# Base phrases that are always counted and reported, regardless of overlapping matches.
_BASE = """
gpl                 gnu             gnu general public license
apache              apache          apache license
cc-by               cc              cc by
mit                 mit             mit license
"""

# Rights notices that do not name a license.
_NOTICES = r"""
all-rights-reserved reserved        all (other )?rights (are )?reserved
all-rights-reserved vorbehalten     alle rechte (sind |bleiben )?vorbehalten
all-rights-reserved droits          tous (les )?droits (sont )?r[eé]serv[eé]s
all-rights-reserved reservados      todos los derechos (est[aá]n )?reservados
all-rights-reserved reservados      todos os direitos reservados
all-rights-reserved riservati       tutti i diritti (sono )?riservati
all-rights-reserved voorbehouden    alle rechten voorbehouden
all-rights-reserved wszelkie        wszelkie prawa zastrze[zż]one
all-rights-reserved защищены        все права защищены
some-rights-reserved reserved       some rights reserved
proprietary         proprietary     (proprietary and confidential|confidential and proprietary)
proprietary         proprietary     proprietary (software )?licen[cs]e
proprietary         prohibited      unauthori[sz]ed (copying|reproduction|use)( \w+){0,9} prohibited
proprietary         reproduced      no part of this \w+ (may|can|shall) be reproduced
proprietary         permission      not be (copied|reproduced|republished)( \w+){0,10} permission
proprietary         rewritten       may not be published broadcast rewritten or redistributed
eula                agreement       end user licen[cs]e agreement
eula                eula            (accept|agree to|terms of) (the|this) eula
non-commercial      commercial      for (personal )?non commercial (use|purposes) only
non-commercial      noncommercial   for (personal )?noncommercial (use|purposes) only
non-commercial      commercial      commercial use is (not (allowed|permitted)|(strictly )?prohibited)
research-only       research        (licensed|provided) for (academic )?research (use|purposes) only
public-domain       domain          (released|placed|dedicated|put) (in|into|to) the public domain
public-domain       domain          this (work|file|code|text|software) is (in the )?public domain
public-domain       gemeinfrei      (ist|sind) gemeinfrei
public-domain       domaine         (plac[eé]e?|est) dans le domaine public
public-domain       dominio         obra (es|est[aá]) (de|en el) dominio p[uú]blico
us-government-work  government      is a work of the (united states|u s|us)( federal)? government
"""

# Names of licenses and license families.
_NAMES = r"""
gpl                 gpl             (gnu gpl|gpl licen[cs]ed?|under (the )?(terms of the )?gpl)
gpl                 gnu             gnu (general )?public licen[cs]e
gpl                 gnu             licence publique g[eé]n[eé]rale gnu
gpl                 gnu             licencia p[uú]blica general (de )?gnu
lgpl                lgpl            (gnu lgpl|lgpl licen[cs]ed?|under (the )?(terms of the )?lgpl)
lgpl                lesser          (gnu )?lesser (gnu )?(general )?public licen[cs]e
lgpl                gnu             gnu library (general )?public licen[cs]e
agpl                agpl            (gnu agpl|agpl licen[cs]ed?|under (the )?(terms of the )?agpl)
agpl                affero          (gnu )?affero (gnu )?(general public licen[cs]e|gpl( licen[cs]e)?)
gfdl                gnu             gnu (free documentation licen[cs]e|fdl)
gfdl                gfdl            (gfdl licen[cs]ed?|under (the )?gfdl)
apache              apache          apache (software )?licen[cs]ed?
apache              apache          (licence|licencia|licenza) apache|apache lizenz
mit                 mit             mit (style |x11 |expat )?licen[cs]ed?
mit                 mit             (licensed|released|distributed|available) under (the )?mit
mit                 mit             (licence|licencia|licenza) mit|der mit lizenz
mit                 expat           expat licen[cs]e
x11                 x11             x11 licen[cs]e
bsd                 bsd             bsd (style |like )?licen[cs]ed?
bsd                 berkeley        berkeley software distribution licen[cs]e
isc                 isc             isc licen[cs]ed?
mpl                 mozilla         mozilla public licen[cs]e
mpl                 mpl             (mpl licen[cs]ed?|under the mpl)
epl                 eclipse         eclipse public licen[cs]e
edl                 eclipse         eclipse distribution licen[cs]e
cddl                distribution    common development and distribution licen[cs]e
cddl                cddl            (cddl licen[cs]ed?|under the cddl)
cpl                 license         common public license
cpal                attribution     common public attribution licen[cs]e
eupl                european        european union public licen[cs]e
eupl                eupl            under the eupl
artistic            artistic        (under|of) the (perl )?artistic licen[cs]e
artistic            perl            under the same terms as perl itself
zlib                zlib            zlib (libpng )?licen[cs]e
libpng              libpng          libpng licen[cs]e
bsl-1.0             boost           boost software licen[cs]e
unlicense           unlicense       the unlicense|unlicense org
wtfpl               wtfpl           wtfpl
psf                 python          python software foundation licen[cs]e
psf                 psf             psf licen[cs]e( agreement)?
php                 php             php licen[cs]e
ruby                ruby            ruby (s )?licen[cs]e
postgresql          postgresql      postgresql licen[cs]e
openssl             openssl         openssl licen[cs]e
openldap            openldap        openldap public licen[cs]e
curl                curl            curl licen[cs]e
vim                 vim             vim licen[cs]e
icu                 icu             icu licen[cs]e
unicode             unicode         unicode (inc )?licen[cs]e( agreement)?
w3c                 w3c             w3c (software|document)( and document)?( notice and)? licen[cs]e
ncsa                ncsa            ncsa (open source )?licen[cs]e
afl                 academic        academic free licen[cs]e
osl                 license         open software license
ecl                 educational     educational community licen[cs]e
ms-pl               microsoft       microsoft (public|permissive) licen[cs]e
ms-rl               reciprocal      microsoft reciprocal licen[cs]e
rpl                 reciprocal      reciprocal public licen[cs]e
apsl                apple           apple public source licen[cs]e
ipl                 ibm             ibm public licen[cs]e
npl                 netscape        netscape public licen[cs]e
spl                 license         sun public license
qpl                 license         q public license
zpl                 zope            zope public licen[cs]e
lppl                latex           latex project public licen[cs]e
ofl                 font            (sil )?open font licen[cs]e
ubuntu-font         ubuntu          ubuntu font licen[cs]e
freetype            freetype        freetype (project )?licen[cs]e
cecill              cecill          cecill (free software )?licen[cs]e|licence cecill
upl                 permissive      universal permissive licen[cs]e
mulan-psl           mulan           mulan (psl|permissive software licen[cs]e)
blue-oak            oak             blue oak model licen[cs]e
sleepycat           sleepycat       sleepycat (public )?licen[cs]e
nasa                nasa            nasa open source agreement
beerware            beerware        beerware licen[cs]e
beerware            ware            beer ware licen[cs]e
sspl                license         server side public license
busl                license         business source license
fsl                 license         functional source license
elastic             elastic         elastic licen[cs]e
commons-clause      clause          commons clause( licen[cs]e)?
polyform            polyform        polyform (noncommercial|shield|strict|small business|free trial)
hippocratic         hippocratic     hippocratic licen[cs]e
cern-ohl            cern            cern (ohl|open hardware licen[cs]e)
openrail            openrail        openrail( m)?
rail                responsible     responsible ai licen[cs]e
odbl                database        open database licen[cs]e
odbl                odbl            odbl
odc-by              commons         open data commons attribution licen[cs]e
pddl                dedication      public domain dedication and licen[cs]e
cdla                agreement       community data licen[cs]e agreement
ogl                 government      open government licen[cs]e
etalab              ouverte         licence ouverte
dl-de               datenlizenz     datenlizenz deutschland
free-art            license         free art license
free-art            libre           licence art libre
open-publication    publication     open publication licen[cs]e
open-game           license         open gam(e|ing) license
gutenberg           gutenberg       project gutenberg (tm )?licen[cs]e
creative-commons    commons         creative commons (licen[cs]ed?|lizenz)
creative-commons    commons         (licence|licencia|licenza) creative commons
cc-by               commons         creative commons (attribution|namensnennung|atribuci[oó]n)
"""

# Specific license versions and variants.
_VARIANTS = r"""
gpl-1.0             gnu             gnu general public licen[cs]e (version |v ?)1( 0)?
gpl-2.0             gnu             gnu general public licen[cs]e (gpl )?(version |v ?)2( 0)?
gpl-3.0             gnu             gnu general public licen[cs]e (gpl )?(version |v ?)3( 0)?
gpl-2.0             gnu             version 2 of the gnu general public licen[cs]e
gpl-3.0             gnu             version 3 of the gnu general public licen[cs]e
gpl-2.0             gpl             (gnu )?gpl ((version |v ?)2( 0)?|2 0)( licen[cs]e)?
gpl-3.0             gpl             (gnu )?gpl ((version |v ?)3( 0)?|3 0)( licen[cs]e)?
gpl-2.0             gplv2           gplv2
gpl-3.0             gplv3           gplv3
lgpl-2.0            gnu             gnu library general public licen[cs]e (version |v ?)2( 0)?
lgpl-2.1            lesser          (gnu )?lesser general public licen[cs]e (version |v ?)2 1
lgpl-3.0            lesser          (gnu )?lesser general public licen[cs]e (version |v ?)3( 0)?
lgpl-2.1            lgpl            (gnu )?lgpl (version |v ?)?2 1
lgpl-3.0            lgpl            (gnu )?lgpl ((version |v ?)3( 0)?|3 0)
lgpl-2.1            lgplv2          lgplv2 1
lgpl-3.0            lgplv3          lgplv3
agpl-3.0            affero          (gnu )?affero general public licen[cs]e (version |v ?)3( 0)?
agpl-3.0            agpl            (gnu )?agpl ((version |v ?)3( 0)?|3 0)
agpl-3.0            agplv3          agplv3
gfdl-1.2            gnu             gnu (free documentation licen[cs]e|fdl) (version |v ?)?1 2
gfdl-1.3            gnu             gnu (free documentation licen[cs]e|fdl) (version |v ?)?1 3
classpath-exception classpath       classpath exception
gcc-exception       gcc             gcc runtime library exception
llvm-exception      llvm            with llvm exceptions?
apache-1.1          apache          apache (software )?licen[cs]e (version |v ?)?1 1
apache-2.0          apache          apache (software )?licen[cs]e ((version |v ?)2( 0)?|2 0)
apache-2.0          apache          apache v?2( 0)? licen[cs]ed?|under (the )?apache v?2( 0)?
mit-0               mit             mit (no attribution|0 licen[cs]e)
0bsd                bsd             (zero clause bsd|bsd zero clause)( licen[cs]e)?
0bsd                0bsd            0bsd
bsd-2-clause        bsd             (bsd (2|two) clause|(2|two) clause bsd)( licen[cs]e)?
bsd-2-clause        bsd             simplified bsd licen[cs]e
bsd-2-clause        freebsd         freebsd licen[cs]e
bsd-3-clause        bsd             (bsd (3|three) clause|(3|three) clause bsd)( licen[cs]e)?
bsd-3-clause        bsd             (new|modified|revised) bsd licen[cs]e
bsd-4-clause        bsd             (bsd (4|four) clause|(4|four) clause bsd)( licen[cs]e)?
bsd-4-clause        bsd             (original|old) bsd licen[cs]e
mpl-1.1             mozilla         mozilla public licen[cs]e (version |v ?)?1 1
mpl-2.0             mozilla         mozilla public licen[cs]e (version |v ?)?2 0
mpl-2.0             mpl             (under the )?mpl v?2 0
epl-1.0             eclipse         eclipse public licen[cs]e (version |v ?)?1 0
epl-2.0             eclipse         eclipse public licen[cs]e (version |v ?)?2 0
epl-2.0             epl             under (the )?epl v?2 0
cddl-1.0            cddl            (under the )?cddl (version |v ?)?1 0
cddl-1.1            cddl            (under the )?cddl (version |v ?)?1 1
eupl-1.1            eupl            (under the )?eupl (version |v ?)?1 1
eupl-1.2            eupl            (under the )?eupl (version |v ?)?1 2
artistic-2.0        artistic        ((under|of) the )?artistic licen[cs]e (version |v ?)?2 0
afl-3.0             academic        academic free licen[cs]e (version |v ?)?3 0
osl-3.0             license         open software license (version |v ?)?3 0
ofl-1.1             font            (sil )?open font licen[cs]e (version |v ?)?1 1
lppl-1.3            latex           latex project public licen[cs]e (either )?(version |v ?)?1 3c?
cecill-b            cecill          (licence )?cecill b
cecill-c            cecill          (licence )?cecill c
elastic-2.0         elastic         elastic licen[cs]e v?2( 0)?
cdla-permissive     cdla            cdla permissive
cdla-sharing        cdla            cdla sharing
cc0                 cc0             cc0( 1 0)?( universal)?
cc0                 commons         creative commons (zero|public domain dedication)
public-domain-mark  domain          public domain mark
cc-by-sa            cc              cc by sa
cc-by-nd            cc              cc by nd
cc-by-nc            cc              cc by nc
cc-by-nc-sa         cc              cc by nc sa
cc-by-nc-nd         cc              cc by nc nd
cc-by-sa            attribution     (creative commons )?attribution share ?alike
cc-by-nd            attribution     (creative commons )?attribution no ?deriv\w+
cc-by-nc            attribution     (creative commons )?attribution non ?commercial
cc-by-nc-sa         attribution     (creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd         attribution     (creative commons )?attribution non ?commercial no ?deriv\w+
cc-by-sa            namensnennung   (creative commons )?namensnennung weitergabe unter gleichen
cc-by-nc            namensnennung   (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd            namensnennung   (creative commons )?namensnennung keine bearbeitung(en)?
cc-by-sa            partage         (creative commons )?attribution partage dans les m[eê]mes
cc-by-nc            commerciale     (creative commons )?attribution pas d.utilisation commerciale
cc-by-sa            atribución      (creative commons )?atribución compartir ?igual
cc-by-nc            atribución      (creative commons )?atribución no ?comercial
"""

# Excerpts from license texts and their standard notices.
_LICENSE_TEXTS = r"""
mit                 hereby          permission is hereby granted free of charge to any person obtaining
mit                 portions        included in all copies or substantial portions of the software
isc                 hereby          for any purpose with or without fee is hereby granted
hpnd                hereby          its documentation for any purpose and without fee is hereby granted
bsd                 redistribution  redistribution and use in source and binary forms with or without
bsd-3-clause        endorse         be used to endorse or promote products derived from this software
bsd-4-clause        advertising     all advertising materials mentioning features or use of this software
apache-2.0          compliance      apache license version 2 0 the license you may( \w+){6} compliance
apache-2.0          asf             licensed to the apache software foundation asf under one or more
gpl-2.0-or-later    gnu             gnu general public license as published by( \w+){4} either version 2
gpl-3.0-or-later    gnu             gnu general public license as published by( \w+){4} either version 3
lgpl-2.1-or-later   lesser          gnu lesser general public license as( \w+){6} either version 2 1
lgpl-3.0-or-later   lesser          gnu lesser general public license as( \w+){6} either version 3
agpl-3.0-or-later   affero          gnu affero general public license as( \w+){6} either version 3
gfdl                invariant       with no invariant sections no front cover texts
mpl-2.0             mpl             if a copy of the mpl was not distributed with this file
zlib                misrepresented  the origin of this software must not be misrepresented
bsl-1.0             hereby          hereby granted free of charge to any person or organization
unlicense           unencumbered    free and unencumbered software released into the public domain
json                evil            the software shall be used for good not evil
beerware            beer            you think this stuff is worth it you can buy me a beer in return
cc0                 waived          has waived all copyright and related or neighbou?ring rights
fsfap               royalty         are permitted in any medium without royalty provided the copyright
postgresql          hereby          without fee and without a written agreement is hereby granted
cc-by               unrestricted    permits unrestricted use distribution and reproduction in any medium
gutenberg           ebook           this ebook is for the use of anyone anywhere
"""

# SPDX identifiers and license URLs.
_SPDX_TAGS = r"""
mit                 spdx            spdx license identifier mit(?! 0)
isc                 spdx            spdx license identifier isc
zlib                spdx            spdx license identifier zlib
unlicense           spdx            spdx license identifier unlicense
apache-2.0          spdx            spdx license identifier apache 2 0
bsd-2-clause        spdx            spdx license identifier bsd 2 clause
bsd-3-clause        spdx            spdx license identifier bsd 3 clause
bsl-1.0             spdx            spdx license identifier bsl 1 0
mpl-2.0             spdx            spdx license identifier mpl 2 0
epl-2.0             spdx            spdx license identifier epl 2 0
gpl-2.0             spdx            spdx license identifier gpl 2 0
gpl-3.0             spdx            spdx license identifier gpl 3 0
gpl-2.0-or-later    spdx            spdx license identifier gpl 2 0 or later
gpl-3.0-or-later    spdx            spdx license identifier gpl 3 0 or later
lgpl-2.1            spdx            spdx license identifier lgpl 2 1
lgpl-3.0            spdx            spdx license identifier lgpl 3 0
agpl-3.0            spdx            spdx license identifier agpl 3 0
apache-2.0          apache          apache org licenses license 2 0
mit                 opensource      opensource org licenses? mit( license)?
gpl                 gnu             gnu org (licenses|copyleft) gpl
lgpl                gnu             gnu org (licenses|copyleft) (lgpl|lesser)
agpl                gnu             gnu org licenses agpl
mpl-2.0             mozilla         mozilla org (en us )?mpl 2 0
cc0                 creativecommons creativecommons org publicdomain zero
cc-by               creativecommons creativecommons org licenses by
cc-by-sa            creativecommons creativecommons org licenses by sa
cc-by-nd            creativecommons creativecommons org licenses by nd
cc-by-nc            creativecommons creativecommons org licenses by nc
cc-by-nc-sa         creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd         creativecommons creativecommons org licenses by nc nd
"""

# Negations have no label and only suppress the matches they contain.
_NEGATIONS = r"""
-                   licensed        (not|never|no longer) licensed under( the)?( \w+){1,5}? licen[cs]e
-                   licensed        (not|never|no longer) licensed under( the)? ([al]?gpl|mit|mpl)
-                   incompatible    incompatible with the( \w+){1,5}? licen[cs]e
-                   domain          (not|never)( been)? (released|placed) (in|into) the public domain
"""


def _parse_rules(table: str, priority: int, confidence: float) -> tuple[Rule, ...]:
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return tuple(
        Rule(None if label == "-" else label, keyword, pattern, priority, confidence)
        for label, keyword, pattern in rows
    )


BASE_RULES = _parse_rules(_BASE, priority=0, confidence=0.7)
RULES = (
    *_parse_rules(_NEGATIONS, priority=5, confidence=0.0),
    *_parse_rules(_SPDX_TAGS, priority=4, confidence=1.0),
    *_parse_rules(_LICENSE_TEXTS, priority=4, confidence=0.95),
    *_parse_rules(_VARIANTS, priority=3, confidence=0.9),
    *_parse_rules(_NAMES, priority=2, confidence=0.7),
    *_parse_rules(_NOTICES, priority=1, confidence=0.5),
)
