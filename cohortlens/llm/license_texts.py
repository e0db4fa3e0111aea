"""Whole licences, the notices that they ask authors to put into files, and how documents state a licence."""

from importlib.resources import files


def _notice(name: str, versions: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either {versions} of the License, or (at your option) any later version."
    )


#: (label, wording). Case, punctuation and line breaks don't matter.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", _notice("General Public License", "version 2")),
    ("gpl-3.0", _notice("General Public License", "version 3")),
    ("lgpl-2.1", _notice("Lesser General Public License", "version 2.1")),
    ("lgpl-3.0", _notice("Lesser General Public License", "version 3")),
    ("agpl-3.0", _notice("Affero General Public License", "version 3")),
    ("mit", "Released under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Every file of the folder is a whole licence; its name is the label.
LICENSES = tuple(
    (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
    for file in sorted(files(__package__).joinpath("wordings").iterdir(), key=lambda file: file.name)
    if file.name.endswith(".txt")
)
TEMPLATES = NOTICES + LICENSES

#: Phrases that name a licence wherever their words stand side by side.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
