"""Templates for detecting common licenses: published texts, file headers, notices and SPDX tags."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text to match. Any ``key_words`` (rarest first) distinguish it from similar ones and must all match."""

    license: str
    key_words: str
    text: str


# The next seven constants are the standard texts and file headers, as published by the license stewards.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""
MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
UNLICENSE_TEXT = (
    "This is free and unencumbered software released into the public domain."
)

# Maps each GNU license's short name to its distinguishing title word and its versions.
GNU_LICENSES = {
    "GPL": ("", ["2", "3"]),
    "LGPL": ("Lesser", ["2.1", "3"]),
    "AGPL": ("Affero", ["3"]),
}

# Creative Commons license elements, their valid combinations, and the supported versions.
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = ["2.0", "3.0", "4.0"]


def _build_gnu_templates(name: str, variant: str, version: str) -> list[Template]:
    identifier = f"{name}-{float(version)}"
    key_words = f"{variant} GNU {version}"
    title = f"GNU {variant} General Public"
    header = (
        f"you can redistribute it and/or modify it under the terms of the {title} License as published by the Free "
        f"Software Foundation, either version {version} of the License"
    )
    notice = f"licensed under the {title} License, version {version}"
    return [
        Template(identifier, key_words, notice),
        Template(identifier, key_words, header),
    ]


def _build_cc_templates(name: str, version: str) -> list[Template]:
    identifier = f"CC-{name}-{version}"
    title = "-".join(CC_ELEMENTS[element] for element in name.split("-"))
    return [
        Template(
            identifier, f"CC {name} {version}", f"Licensed under CC {name} {version}"
        ),
        Template(
            identifier,
            f"{title} Commons {version}",
            f"licensed under a Creative Commons {title} {version}",
        ),
    ]


def _build_spdx_template(identifier: str) -> Template:
    return Template(
        identifier, f"SPDX {identifier}", f"SPDX-License-Identifier: {identifier}"
    )


GRANT_TEMPLATES = (
    Template("MIT", "MIT License", "Released under the MIT License"),
    Template("MIT", "", MIT_TEXT),
    Template("ISC", "", ISC_TEXT),
    Template("BSD-2-Clause", "", BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", "endorse", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE),
    Template(
        "Apache-2.0", "Apache 2", "Licensed under the Apache License, Version 2.0"
    ),
    Template("Apache-2.0", "Apache 2", APACHE_HEADER),
    Template("MPL-2.0", "Mozilla 2", MOZILLA_HEADER),
    Template("Unlicense", "unencumbered", UNLICENSE_TEXT),
    Template("CC0-1.0", "CC0 Universal", "CC0 1.0 Universal"),
    *(
        template
        for name, (variant, versions) in GNU_LICENSES.items()
        for version in versions
        for template in _build_gnu_templates(name, variant, version)
    ),
    *(
        template
        for name in CC_LICENSES
        for version in CC_VERSIONS
        for template in _build_cc_templates(name, version)
    ),
)

TEMPLATES = (
    *GRANT_TEMPLATES,
    *map(
        _build_spdx_template,
        dict.fromkeys(template.license for template in GRANT_TEMPLATES),
    ),
    Template("All-Rights-Reserved", "reserved rights all", "All rights reserved"),
)
