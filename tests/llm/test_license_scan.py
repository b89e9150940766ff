"""Licences found by the standard headers of source files."""

from __future__ import annotations

from pitreport.llm.license_scan import scan_licenses


def header(name: str, version: str) -> str:
    return f"""
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {name} Public License as published by
 * the Free Software Foundation, {version} of the License, or
 * (at your option) any later version."""


def test_gnu_headers(spark):
    cases = [
        (header("General", "either version 2"), ["gpl-2"]),
        (header("General", "either version 3"), ["gpl-3"]),
        (header("Lesser General", "either version 3"), ["lgpl-3"]),
        (header("Affero General", "either version 3"), ["agpl-3"]),
        (header("General", "version 2"), ["gpl-2"]),
        (header("General", "either version 2") + header("Lesser General", "either version 3"), ["gpl-2", "lgpl-3"]),
        ("licensed under the GNU General Public License, version 3", ["gpl-3"]),
        ("version 3 of the license, published by the foundation", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect()}
    for i, (_, labels) in enumerate(cases):
        assert found[i][0] == labels and (found[i][1] > 0.5) == bool(labels)
