"""License phrases and notice templates used by the license scanner."""

# License names mapped to labels. These require an exact phrase match.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Excerpts from public license notices mapped to labels. These allow fuzzy matches.
LICENSE_TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the"
    ' License is distributed on an "AS IS" BASIS': "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met": "bsd",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU General Public License as published by the Free Software Foundation": "gnu-notice",
    "GNU General Public License, version 3": "gpl-3.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
