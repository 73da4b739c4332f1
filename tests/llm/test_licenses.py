"""License labels of notices that resemble each other, and of rows that share a key."""

from strongbox.llm import licenses

SENTENCES = {
    "Released under the Apache License": "",
    "It is released under the BSD license.": "",
    "Released under the MIT license": "mit",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "This work is licensed under the GNU General Public License, version 2.": "",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Plain words.": "",
}


def test_each_notice_gets_its_own_label_also_where_keys_repeat(spark):
    rows = [(key, f"Some words before. {text} And more words after it.", "x") for text in SENTENCES for key in (1, None)]
    found = licenses.license_labels(spark.createDataFrame(rows + [(1, None, "x")], "doc_id bigint, text string, labels string")).collect()
    expected = sorted([(str(key), label) for label in SENTENCES.values() for key in (1, None)] + [("1", "")])
    assert sorted((str(r["doc_id"]), ",".join(r["labels"])) for r in found) == expected
