"""Default catalog of license texts and notices for license scanning, keyed by SPDX identifier."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from landfall.workspace import escape_glob

# One file per license: a title line followed by the full text, or by the standard header for long licenses.
LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")

NO_LICENSE = "LicenseRef-All-Rights-Reserved"

# Aliases that one-sentence notices use for a license, in addition to its identifier.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "ISC": [],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": [],
}

# A notice consists of a subject, a verb and an article, followed by a license name.
NOTICE_SUBJECTS = ["", "This work is", "This project is", "This software is"]
NOTICE_VERBS = ["licensed under", "released under", "distributed under"]
NOTICE_ARTICLES = ["", "the", "a"]

# Common formats of a license's title line.
TITLE_TEMPLATES = ["", "{title}", "The {title}", "{title} ({id})", "The {title} ({id})"]
# Maps a clause to an alternative wording that counts as the same license.
CLAUSE_VARIANTS = {
    "Neither the name of the copyright holder nor the names of its contributors may be used": (
        "The name of the author may not be used"
    ),
}
# In long licenses, this line is followed by an appendix on how to apply the license, which copies often omit.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every text variant and notice of each license."""
    for path in sorted(LICENSE_TEXTS_DIR.glob("*.txt")):
        title, _, body = path.read_text(encoding="utf-8").partition("\n")
        body_variants = [
            body,
            *(
                body.replace(*pair)
                for pair in CLAUSE_VARIANTS.items()
                if pair[0] in body
            ),
        ]
        for template, body_variant in product(TITLE_TEMPLATES, body_variants):
            yield path.stem, f"{template.format(title=title, id=path.stem)}\n{body_variant}"
    for license_id, names in LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for words in product(
            NOTICE_SUBJECTS,
            NOTICE_VERBS,
            NOTICE_ARTICLES,
            [license_id, f"{license_id} License", *names],
        ):
            yield license_id, " ".join(filter(None, words))
    yield NO_LICENSE, "All rights reserved."


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return the output of ``iter_license_texts`` as a DataFrame with ``license`` and ``text`` columns."""
    pairs = from_json(
        lit(json.dumps(list(iter_license_texts()))), "array<array<string>>"
    )
    return (
        spark.range(1)
        .select(explode(pairs).alias("pair"))
        .selectExpr("pair[0] AS license", "pair[1] AS text")
    )


def read_licenses(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read ``license`` and ``text`` rows from a directory with one file per license, such as the SPDX list's ``text``.

    The license name is the file name without ``.txt``. A text containing ``END_OF_TERMS`` also produces variants
    without the appendix.
    """
    text = col("value")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    terms = substring_index(text, END_OF_TERMS, 1)
    variants = when(terms == text, array(text)).otherwise(
        array(text, terms, concat(terms, lit(END_OF_TERMS)))
    )
    files_df = spark.read.text(escape_glob(license_dir), wholetext=True)
    return files_df.select(
        regexp_replace(file_name, r"\.txt\z", "").alias("license"),
        explode(variants).alias("text"),
    )
