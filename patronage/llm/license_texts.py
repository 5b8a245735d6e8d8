"""Licence notices by label, each with the phrases that must stand in a text for it to count."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A standard wording and its mandatory phrases; words are compared without case and punctuation.

    Short wordings stand without opening words that texts leave out, such as "This work is".
    """

    label: str
    text: str
    phrases: tuple[str, ...]


#: Phrases that name a licence by themselves.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

NOTICES = (
    Notice("mit-terms", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software""", ("permission is hereby granted free of charge",)),
    Notice("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
           ("with or without fee", "permission notice appear in all copies")),
    Notice("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""", ("redistribution and use in source and binary forms",)),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("gpl-3.0", "Licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Notice("gpl-terms", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""", ("gnu general public license",)),
    Notice("lgpl-terms", """This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation""", ("gnu lesser general public license",)),
    Notice("mpl-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0",
           ("mozilla public license v 2 0",)),
    Notice("mit-notice", "Released under the MIT License", ("mit license",)),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Notice("cc-by-4.0", "Licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution 4 0 international license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software released into the public domain",)),
    # Grants that name a version.
    *(Notice(f"gpl-{version}.0", f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version {version}""",
             ("gnu general public license", f"either version {version}")) for version in (1, 2, 3)),
    *(Notice(f"lgpl-{version}", f"""This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        {name} General Public License as published by the Free Software Foundation; either version {version.removesuffix(".0")} of the License""",
             (f"gnu {name} general public license", f"either version {version.removesuffix('.0').replace('.', ' ')} of the license"))
      for name, version in (("library", "2.0"), ("lesser", "2.1"), ("lesser", "3.0"))),
    # Heads of whole licences.
    Notice("gpl-1.0", "GNU General Public License Version 1, February 1989", ("license version 1 february 1989",)),
    Notice("gpl-2.0", "GNU General Public License Version 2, June 1991", ("gnu general public license version 2 june 1991",)),
    Notice("gpl-3.0", "GNU General Public License Version 3, 29 June 2007", ("gnu general public license version 3 29 june 2007",)),
    Notice("lgpl-2.0", "GNU Library General Public License Version 2, June 1991", ("library general public license version 2 june 1991",)),
    Notice("lgpl-2.1", "GNU Lesser General Public License Version 2.1, February 1999", ("license version 2 1 february 1999",)),
    Notice("lgpl-3.0", "GNU Lesser General Public License Version 3, 29 June 2007", ("lesser general public license version 3 29 june 2007",)),
    Notice("agpl-3.0", "GNU Affero General Public License Version 3, 19 November 2007", ("license version 3 19 november 2007",)),
    Notice("gfdl-1.2", "GNU Free Documentation License Version 1.2, November 2002", ("license version 1 2 november 2002",)),
    Notice("gfdl-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008", ("license version 1 3 3 november 2008",)),
    Notice("apache-2.0", "Apache License Version 2.0, January 2004", ("apache license version 2 0 january 2004",)),
    Notice("mpl-1.1", "Mozilla Public License Version 1.1", ("mozilla public license version 1 1",)),
    Notice("mpl-2.0", "Mozilla Public License Version 2.0", ("mozilla public license version 2 0",)),
    Notice("epl-2.0", "Eclipse Public License - v 2.0", ("eclipse public license v 2 0",)),
    Notice("bsl-1.0", "Boost Software License - Version 1.0 - August 17th, 2003", ("boost software license version 1 0",)),
    Notice("cc0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", ("cc0 1 0 universal",)),
    Notice("artistic-1.0", """The intent of this document is to state the conditions under which a Package may be copied, such that the
        Copyright Holder maintains some semblance of artistic control over the development of the package""",
           ("some semblance of artistic control",)),
    Notice("zlib", """In no event will the authors be held liable for any damages arising from the use of this software. Permission is
        granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it
        freely""", ("permission is granted to anyone to use this software for any purpose",)),
)
