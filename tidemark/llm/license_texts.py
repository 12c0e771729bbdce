"""Phrases and templates of common licences; see ``license_scan`` for the markup."""

#: Fixed phrases and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software
and associated documentation files the software to deal in the software without restriction including
without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies
of the software and to permit persons to whom the software is furnished to do so subject to the
following conditions the above copyright notice and this permission notice [including the next paragraph]
shall be included in all copies or substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited
to the warranties of merchantability fitness for a particular purpose and noninfringement in no event
shall {20} be liable for any claim damages or other liability whether in an action of contract tort or
otherwise arising from out of or in connection with the software or the use or other dealings in the
software"""

_ISC = """permission to use copy modify and [or] distribute this software for any purpose with or without
fee is hereby granted provided that the above copyright notice and this permission notice appear in all
copies the software is provided as is and {20} disclaims all warranties with regard to this software
including all implied warranties of merchantability and fitness in no event shall {20} be liable for any
special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data
or profits whether in an action of contract negligence or other tortious action arising out of or in
connection with the use or performance of this software"""

_BSD = """redistribution and use in source and binary forms with or without modification are permitted
provided that the following conditions are met [1] redistributions of source code must retain the above
copyright notice this list of conditions and the following disclaimer [2] redistributions in binary form
must reproduce the above copyright notice this list of conditions and the following disclaimer in the
documentation and or other materials provided with the distribution [3] [all advertising materials
mentioning features or use of this software must display the following acknowledgement this product
includes software developed by {20}] [3] [4] [neither the name of {20} nor the names of {2} contributors may
be used to endorse or promote products derived from this software without specific prior written permission]
[the name of {20} may not be used to endorse or promote products derived from this software without specific
prior written permission] this software is provided by {20} as is and any express or implied warranties
including but not limited to the implied warranties of merchantability and fitness for a particular purpose
are disclaimed in no event shall {20} be liable for any direct indirect incidental special exemplary or
consequential damages including but not limited to procurement of substitute goods or services loss of use
data or profits or business interruption however caused and on any theory of liability whether in contract
strict liability or tort including negligence or otherwise arising in any way out of the use of this software
even if advised of the possibility of such damage"""

#: Labels and templates: full texts, then notices.
TEMPLATES = (
    ("mit", _MIT),
    ("mit", _MIT.replace("noninfringement", "non infringement")),
    ("isc", _ISC),
    ("isc", _ISC.replace("disclaims", "disclaim")),
    ("bsd", _BSD),
    ("mit", "released under the [terms of the] mit license"),
    ("mit", "licensed under the [terms of the] mit license"),
    ("bsd", "licensed under the [terms of the] bsd [2 clause] [3 clause] license"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3"),
    ("gpl-2", "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license {2} 2 0"),
    ("cc-by-nc", "licensed under [a] [the] cc by nc"),
    ("cc-by-nc", "licensed under [a] [the] creative commons attribution noncommercial {1} {3} license"),
    ("cc-by-sa", "licensed under [a] [the] cc by sa"),
    ("cc-by-sa", "licensed under [a] [the] creative commons attribution sharealike {3} license"),
    ("cc-by", "licensed under [a] [the] cc by [version] 4 0"),
    ("cc-by", "licensed under [a] [the] creative commons attribution [4 0] [international] license"),
)
