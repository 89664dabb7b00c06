"""Templates for common license notices, as (label, family, text) tuples.

Labels within a family are mutually exclusive, so each notice in a document is assigned the best-matching one.
"""

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation"
)
_GNU_LICENSES = {"gpl": "", "lgpl": "Lesser ", "agpl": "Affero "}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = [
    ("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("mit", "mit", "Released under the MIT License"),
    ("mit", "mit", "Licensed under the MIT License"),
    (
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "proprietary", "All rights reserved."),
    ("cc0", "creative-commons", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        (label, "gnu", _GNU_NOTICE.format(prefix))
        for label, prefix in _GNU_LICENSES.items()
    ),
    *(
        (label, "gnu", f"licensed under the GNU {prefix}General Public License")
        for label, prefix in _GNU_LICENSES.items()
    ),
    *(
        (f"cc-{code.lower()}", "creative-commons", notice)
        for code, name in _CREATIVE_COMMONS.items()
        for notice in (
            f"Licensed under CC {code} 4.0",
            f"Creative Commons {name} 4.0 International License",
        )
    ),
]
