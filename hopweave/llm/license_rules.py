"""Pattern rules for detecting license statements.

Each pattern is a regular expression that matches whole words in normalized text (lowercase words
separated by single spaces), so "CC BY-NC 4.0" becomes "cc by nc 4 0" and a URL is split into its parts.
Each line below has a label, keywords (every match must contain at least one), and the pattern. In a
pattern, ``L`` expands to "license" or "licence", and ``V`` to an optional version prefix.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A license pattern, evaluated only on texts that contain one of its keywords as a whole word."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def _parse_rules(confidence: float, table: str) -> tuple[LicenseRule, ...]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        pattern = pattern.replace("L", "licen[cs]e").replace(
            "V", "(version |ver |v ?)?"
        )
        rules.append(
            LicenseRule(label, tuple(keywords.split(",")), pattern, confidence)
        )
    return tuple(rules)


# Unversioned names of the three most common license families.
FAMILY_NAME_RULES = _parse_rules(
    0.6,
    """
    mit                 mit             mit license
    apache              apache          apache license
    gpl                 general         general public license
    """,
)

# Excerpts from the license texts.
_LICENSE_TEXT_RULES = _parse_rules(
    1.0,
    """
    mit                 obtaining       granted free of charge to any person obtaining a copy of this software
    mit                 substantial     notice shall be included in all copies or substantial portions
    x11                 consortium      the name of the x consortium shall not be used in advertising
    isc                 fee             with or without fee is hereby granted provided that the above copyright
    0bsd                fee             with or without fee is hereby granted the software is provided
    bsd                 redistribution  redistribution and use in source and binary forms
    bsd-2-clause        materials       other materials provided with the distribution this software is provided
    bsd-3-clause        endorse         may (not )?be used to endorse or promote products derived from this software
    bsd-4-clause        mentioning      all advertising materials mentioning features or use of this software
    apache-2.0          compliance      2 0 the L you may not use this file except in compliance with the L
    apache-2.0          asf             licensed to the apache software foundation asf under one or more
    apache-2.0          reproduction    terms and conditions for use reproduction and distribution
    gpl-2.0             gnu             gnu general public L version 2 june 1991
    gpl-3.0             gnu             gnu general public L version 3 29 june 2007
    gpl-3.0             copyleft        gnu general public L is a free copyleft L for software
    lgpl-2.1            lesser          gnu lesser general public L version 2 1 february 1999
    agpl-3.0            remote          remote network interaction use with the gnu general public L
    mpl-2.0             mpl             if a copy of the mpl was not distributed with this file
    epl                 eclipse         program is provided under the terms of this eclipse public L
    bsl-1.0             organization    granted free of charge to any person or organization obtaining a copy
    zlib                misrepresented  the origin of this software must not be misrepresented
    unlicense           unencumbered    free and unencumbered software released into the public domain
    cc0-1.0             waived          has waived all copyright and related or neighbou?ring rights
    ofl-1.1             font            free of charge to any person obtaining a copy of the font software
    gfdl                invariant       with no invariant sections no front cover texts
    beerware            beer            you can buy me a beer in return
    json                evil            the software shall be used for good not evil
    postgresql          fee             without fee and without a written agreement is hereby granted
    ncsa                deal            to deal with the software without restriction
    fsfap               royalty         are permitted in any medium without royalty provided the copyright notice
    artistic            perl            under the same terms as perl itself
    artistic            artistic        maintains some (semblance of )?artistic control over the development
    python-2.0          psf             L agreement is between the python software foundation psf
    unicode             unicode         obtaining a copy of the unicode data files
    """,
)

# License URLs.
_URL_RULES = _parse_rules(
    0.95,
    """
    mit                 opensource      opensource org licenses? mit( license)?
    bsd-2-clause        opensource      opensource org licenses? bsd 2 clause
    bsd-3-clause        opensource      opensource org licenses? bsd 3 clause
    isc                 opensource      opensource org licenses? isc
    apache-1.1          apache          apache org licenses license 1 1
    apache-2.0          apache          apache org licenses license 2 0
    gpl                 gnu             gnu org (licenses|copyleft) gpl
    gpl-2.0             gnu             gnu org licenses (old licenses )?gpl 2 0
    gpl-3.0             gnu             gnu org licenses gpl 3 0
    lgpl                gnu             gnu org (licenses lgpl|copyleft lesser)
    lgpl-2.1            gnu             gnu org licenses (old licenses )?lgpl 2 1
    lgpl-3.0            gnu             gnu org licenses lgpl 3 0
    agpl-3.0            gnu             gnu org licenses agpl( 3 0)?
    gfdl                gnu             gnu org (licenses|copyleft) fdl
    mpl-1.1             mozilla         mozilla org (en us )?mpl (mpl )?1 1
    mpl-2.0             mozilla         mozilla org (en us )?mpl 2 0
    epl-1.0             eclipse         eclipse org legal epl v10
    epl-2.0             eclipse         eclipse org legal epl (2 0|v20)
    bsl-1.0             boost           boost org license 1 0
    unlicense           unlicense       unlicense org
    wtfpl               wtfpl           wtfpl net
    ofl-1.1             sil             scripts sil org ofl
    cc-by               creativecommons creativecommons org licenses by
    cc-by-sa            creativecommons creativecommons org licenses by sa
    cc-by-nd            creativecommons creativecommons org licenses by nd
    cc-by-nc            creativecommons creativecommons org licenses by nc
    cc-by-nc-sa         creativecommons creativecommons org licenses by nc sa
    cc-by-nc-nd         creativecommons creativecommons org licenses by (nc nd|nd nc)
    cc0-1.0             creativecommons creativecommons org publicdomain zero
    public-domain       creativecommons creativecommons org publicdomain mark
    odbl-1.0            opendatacommons opendatacommons org licenses odbl
    odc-by-1.0          opendatacommons opendatacommons org licenses by
    pddl-1.0            opendatacommons opendatacommons org licenses pddl
    lppl                lppl            latex project org lppl
    """,
)

# License names and short identifiers that specify a version or variant.
_VERSION_RULES = _parse_rules(
    0.9,
    """
    mit-0               mit             mit (0|no attribution)( L)?
    apache-1.0          apache          apache (software )?L V1 0
    apache-1.1          apache          apache (software )?L V1 1
    apache-2.0          apache          apache (software |public )?L V2( 0)?
    apache-2.0          apache          apache V2( 0)? licen[cs]ed?
    apache-2.0          apache          (L|identifier|under|under the) apache V2( 0)?
    apache-2.0          asl             asl V2 0
    gpl-1.0             general         (gnu )?general public L V1( 0)?
    gpl-2.0             general         (gnu )?general public L (gpl )?V2( 0)?
    gpl-3.0             general         (gnu )?general public L (gpl )?V3( 0)?
    gpl-2.0             general         (gnu )?general public L as published by( [a-z]+){1,5} version 2
    gpl-3.0             general         (gnu )?general public L as published by( [a-z]+){1,5} version 3
    gpl-2.0             general         version 2 of the gnu general public L
    gpl-3.0             general         version 3 of the gnu general public L
    gpl-2.0             gpl,gpl2,gplv2  (gnu )?gpl( V|v?)2( 0)?
    gpl-3.0             gpl,gpl3,gplv3  (gnu )?gpl( V|v?)3( 0)?
    lgpl-2.0            library         (gnu )?library general public L V2( 0)?
    lgpl-2.1            lesser          (gnu )?lesser general public L (lgpl )?V2 1
    lgpl-3.0            lesser          (gnu )?lesser general public L (lgpl )?V3( 0)?
    lgpl-2.0            library         (gnu )?library general public L as published by( [a-z]+){1,5} version 2
    lgpl-2.1            lesser          (gnu )?lesser general public L as published by( [a-z]+){1,5} version 2 1
    lgpl-3.0            lesser          (gnu )?lesser general public L as published by( [a-z]+){1,5} version 3
    lgpl-2.0            lgpl,lgplv2     (gnu )?lgpl( V|v)2( 0)?
    lgpl-2.1            lgpl,lgplv2     (gnu )?lgpl( V|v)2 1
    lgpl-3.0            lgpl,lgplv3     (gnu )?lgpl( V|v)3( 0)?
    agpl-1.0            affero          affero general public L V1( 0)?
    agpl-3.0            affero          (gnu )?affero general public L (agpl )?V3( 0)?
    agpl-3.0            affero          (gnu )?affero general public L as published by( [a-z]+){1,5} version 3
    agpl-3.0            affero          (gnu )?affero gpl( V|v?)3( 0)?
    agpl-3.0            agpl,agplv3     (gnu )?agpl( V|v)3( 0)?
    gfdl-1.1            gfdl,gnu        (gnu free documentation L|gfdl) V1 1
    gfdl-1.2            gfdl,gnu        (gnu free documentation L|gfdl) V1 2
    gfdl-1.3            gfdl,gnu        (gnu free documentation L|gfdl) V1 3
    bsd-2-clause        bsd             (bsd (2|two) clause|(2|two) clause bsd)( L)?
    bsd-2-clause        bsd,freebsd     (simplified bsd|freebsd) L
    bsd-3-clause        bsd             (bsd (3|three) clause|(3|three) clause bsd)( L)?
    bsd-3-clause        bsd             (new|modified|revised) bsd L
    bsd-3-clause-clear  bsd             (bsd 3 clause clear|clear bsd L)
    bsd-4-clause        bsd             (bsd (4|four) clause|(4|four) clause bsd)( L)?
    bsd-4-clause        bsd             (original|old) bsd L
    0bsd                0bsd,bsd        (0bsd|zero clause bsd|bsd zero clause)( L)?
    mpl-1.0             mozilla,mpl     (mozilla public L|mpl) V1 0
    mpl-1.1             mozilla,mpl     (mozilla public L|mpl) V1 1
    mpl-2.0             mozilla,mpl     (mozilla public L|mpl) V2( 0)?
    epl-1.0             eclipse,epl     (eclipse public L|epl) V1 0
    epl-2.0             eclipse,epl     (eclipse public L|epl) V2 0
    cddl-1.0            cddl,common     (common development and distribution L|cddl) V1 0
    cddl-1.1            cddl,common     (common development and distribution L|cddl) V1 1
    cpl-1.0             common          common public L V1 0
    eupl-1.1            eupl,european   (european union public L|eupl) V1 1
    eupl-1.2            eupl,european   (european union public L|eupl) V1 2
    artistic-1.0        artistic        artistic (L )?V1 0
    artistic-2.0        artistic        artistic (L )?V2 0
    afl-2.1             academic        academic free L V2 1
    afl-3.0             academic        academic free L V3 0
    osl-2.1             open,osl        (open software L|osl) V2 1
    osl-3.0             open,osl        (open software L|osl) V3 0
    ecl-2.0             educational     educational community L V2 0
    bsl-1.0             boost           boost software L( V1 0)?
    busl-1.1            business,busl   (business source L|busl) V1 1
    sspl-1.0            server,sspl     (server side public L|sspl) V1( 0)?
    elastic-2.0         elastic         elastic L V2( 0)?
    upl-1.0             permissive      universal permissive L( V1 0)?
    ofl-1.1             font,ofl        ((sil )?open font L|ofl) V1 1
    lppl-1.3            latex,lppl      (latex project public L|lppl) V1 3[a-c]?
    php-3.01            php             php L V3 01?
    python-2.0          python          python software foundation L( V2)?
    zpl-2.1             zope,zpl        (zope public L|zpl) V2 1
    apsl-2.0            apple,apsl      (apple public source L|apsl) V2 0
    cecill-2.1          cecill          cecill (L )?V2 1
    cecill-b            cecill          cecill b( L)?
    cecill-c            cecill          cecill c( L)?
    mulanpsl-2.0        mulan           mulan (permissive software L|psl) V2
    blueoak-1.0.0       oak             blue oak model L
    cc0-1.0             cc0             cc0 1 0( universal)?( public domain dedication)?
    cc-by-2.0           cc              cc by 2 0
    cc-by-2.5           cc              cc by 2 5
    cc-by-3.0           cc              cc by 3 0
    cc-by-4.0           cc              cc by 4 0
    cc-by-sa-2.0        cc              cc by sa 2 0
    cc-by-sa-2.5        cc              cc by sa 2 5
    cc-by-sa-3.0        cc              cc by sa 3 0
    cc-by-sa-4.0        cc              cc by sa 4 0
    cc-by-nd-3.0        cc              cc by nd 3 0
    cc-by-nd-4.0        cc              cc by nd 4 0
    cc-by-nc-3.0        cc              cc by nc 3 0
    cc-by-nc-4.0        cc              cc by nc 4 0
    cc-by-nc-sa-3.0     cc              cc by nc sa 3 0
    cc-by-nc-sa-4.0     cc              cc by nc sa 4 0
    cc-by-nc-nd-3.0     cc              cc by nc nd 3 0
    cc-by-nc-nd-4.0     cc              cc by nc nd 4 0
    cc-by-3.0           commons         creative commons attribution 3 0
    cc-by-4.0           commons         creative commons attribution 4 0
    cc-by-sa-3.0        commons         creative commons attribution share ?alike 3 0
    cc-by-sa-4.0        commons         creative commons attribution share ?alike 4 0
    cc-by-nd-4.0        commons         creative commons attribution no ?derivatives 4 0
    cc-by-nc-4.0        commons         creative commons attribution non ?commercial 4 0
    cc-by-nc-sa-4.0     commons         creative commons attribution non ?commercial share ?alike 4 0
    cc-by-nc-nd-4.0     commons         creative commons attribution non ?commercial no ?derivatives 4 0
    odbl-1.0            database,odbl   (open database L|odbl) V1 0
    cdla-permissive     permissive      (community data L agreement|cdla) permissive
    cdla-sharing        sharing         (community data L agreement|cdla) sharing
    ogl-uk-3.0          government      open government L V3( 0)?
    polyform-nc         polyform        polyform non ?commercial( L)?
    """,
)

# License grants that do not specify a version.
_GRANT_RULES = _parse_rules(
    0.8,
    """
    mit                 mit             under (the terms of )?(the |an? )?mit (style )?L
    mit                 mit             (licen[cs]ed|released|distributed) under (the )?mit
    mit                 mit             mit licen[cs]ed
    mit                 spdx            spdx L identifier mit
    isc                 spdx            spdx L identifier isc
    zlib                spdx            spdx L identifier zlib
    unlicense           unlicense       (spdx L identifier|under the) unlicense
    apache              apache          under (the terms of )?(the |an )?apache (software )?L
    bsd                 bsd             under (the terms of )?(the |a )?bsd (style )?L
    bsd                 bsd             governed by a bsd style L
    gpl                 general         under (the terms of )?(the )?(gnu )?general public L
    gpl                 gpl             under (the terms of )?(the )?(gnu )?gpl
    lgpl                lgpl            under (the terms of )?(the )?(gnu )?lgpl
    agpl                agpl            under (the terms of )?(the )?(gnu )?agpl
    cc-by               cc              (under|under a|under the|L) cc by(?! (sa|nc|nd) )
    cc-by-sa            cc              cc by sa
    cc-by-nd            cc              cc by nd
    cc-by-nc            cc              cc by nc
    cc-by-nc-sa         cc              cc by nc sa
    cc-by-nc-nd         cc              cc by nc nd
    cc-by               commons         creative commons attribution
    cc-by-sa            commons         creative commons attribution share ?alike
    cc-by-nd            commons         creative commons attribution no ?deriv(s|atives|ative works)
    cc-by-nc            commons         creative commons attribution non ?commercial
    cc-by-nc-sa         commons         creative commons attribution non ?commercial share ?alike
    cc-by-nc-nd         commons         creative commons attribution non ?commercial no ?deriv(s|atives?)
    cc-by               commons         creative commons (namensnennung|paternité|atribución|reconocimiento)
    cc-by-sa            commons         creative commons namensnennung weitergabe unter gleichen bedingungen
    cc-by-sa            commons         creative commons attribution partage dans les mêmes conditions
    cc-by-sa            commons         creative commons (atribución|reconocimiento) compartir ?igual
    cc-by-nc            commons         creative commons namensnennung (nicht kommerziell|keine kommerzielle)
    cc-by-nc            commons         creative commons attribution pas d utilisation commerciale
    cc-by-nc            commons         creative commons (atribución|reconocimiento) no ?comercial
    cc0-1.0             commons         creative commons (zero|cc0)
    public-domain       domain          (released|placed|put) in(to)? the public domain
    public-domain       domain          dedicated to the public domain
    public-domain       domain          this (work|file|code|text|image|software) is in the public domain
    proprietary         proprietary     (proprietary and confidential|confidential and proprietary)
    proprietary         prohibited      unauthori[sz]ed (copying|reproduction)( [a-z]+){1,9} prohibited
    proprietary         reproduced      no part of this (publication|book|work|document) may be reproduced
    non-commercial      only            for (personal (and |or )?)?non ?commercial (use|purposes) only
    non-commercial      only            for (academic|research|educational) (use|purposes) only
    all-rights-reserved reserved        all rights reserved
    all-rights-reserved vorbehalten     alle rechte vorbehalten
    all-rights-reserved droits          tous droits r[eéÉ]serv[eéÉ]s
    all-rights-reserved derechos        (todos los derechos reservados|reservados todos los derechos)
    all-rights-reserved diritti         tutti i diritti (sono )?riservati
    all-rights-reserved direitos        todos os direitos reservados
    all-rights-reserved voorbehouden    alle rechten voorbehouden
    """,
)

# Bare license names, which may be mentions rather than grants.
_MENTION_RULES = _parse_rules(
    0.6,
    """
    mit                 mit             (mit licence|licence mit|licencia mit)
    mit                 expat           expat L
    x11                 x11             (mit )?x11 L
    apache              apache          (apache licence|apache software L|apache lizenz)
    gpl                 general         general public licence
    gpl                 gnu             (gnu gpl|gnu public L|licence publique générale gnu)
    gpl                 gpl             gpl licen[cs]ed?
    lgpl                lesser,library  (gnu )?(lesser|library) (gnu )?general public L
    lgpl                lgpl            (gnu lgpl|lgpl licen[cs]ed?)
    agpl                affero          (gnu )?affero (general public L|gpl)
    agpl                agpl            (gnu agpl|agpl licen[cs]ed?)
    gfdl                gfdl,gnu        (gnu free documentation L|gnu fdl|gfdl)
    bsd                 bsd             bsd (style |like )?licen[cs]ed?
    isc                 isc             isc L
    mpl                 mozilla         mozilla public L
    npl                 netscape        netscape public L
    epl                 eclipse         eclipse public L
    bsd-3-clause        eclipse         eclipse distribution L
    cddl                cddl,common     (common development and distribution L|cddl L)
    eupl                eupl,european   (european union public L|eupl)
    artistic            artistic        (perl|clarified) artistic L
    afl                 academic        academic free L
    ms-pl               microsoft       microsoft public L
    ms-rl               microsoft       microsoft reciprocal L
    ipl-1.0             ibm             ibm public L
    spl-1.0             sun             sun public L
    qpl-1.0             q               q public L
    zlib                zlib            zlib (libpng )?L
    ncsa                ncsa            ncsa open source L
    postgresql          postgresql      postgresql L
    openssl             openssl         openssl L
    ruby                ruby            ruby L
    vim                 vim             vim L
    w3c                 w3c             w3c (software|document) (notice and |and document )?L
    ofl                 font            (sil )?open font L
    lppl                latex           latex project public L
    wtfpl               wtfpl           wtfpl
    beerware            beerware,beer   beer ?ware L
    unlicense           unlicense       the unlicense
    sspl                server          server side public L
    commons-clause      commons         commons clause L condition
    odbl                database,odbl   (open database L|odbl)
    odc-by-1.0          commons         open data commons attribution L
    pddl-1.0            dedication      public domain dedication and L
    ogl                 government      open government L
    openrail            openrail        (creativeml |bigscience )?openrail( m)?
    free-art            art             (free art L|licence art libre)
    cc0-1.0             cc0             cc0
    creative-commons    commons         (creative commons (L|lizenz)|(licence|licencia) creative commons)
    eula                agreement       end user L agreement
    """,
)

RULES = (
    *FAMILY_NAME_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_VERSION_RULES,
    *_GRANT_RULES,
    *_MENTION_RULES,
)
