"""Test license notice detection and SPDX tag and expression parsing. All notices are synthetic."""

import pytest

from tests.llm.corpus import collect_by_doc_id, documents
from turnfold.llm.license_expressions import parse_expression
from turnfold.llm.license_scan import scan_licenses


@pytest.mark.parametrize(
    ("source", "terms"),
    [
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", "permissive"),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", "restricted"),
        ("MIT AND GPL-2.0+ WITH Classpath-exception-2.0", "weak-copyleft"),
        ("GPL-3.0 AND GPL-2.0 WITH Classpath-exception-2.0", "copyleft"),
        ("LicenseRef-Own AND CC0-1.0", "unknown"),
        ("(" * 5000 + "0BSD" + ")" * 5000, "public-domain"),
    ],
    ids=lambda value: value[:40],
)
def test_expressions_follow_precedence_and_parentheses(source, terms):
    expression = parse_expression(f"{source} */ trailing".encode())
    assert (expression.text, expression.terms) == (source, terms)


@pytest.mark.parametrize(
    "source", ["", "MIT OR", "AND MIT", "(MIT", "()", "MIT OR\nISC"]
)
def test_malformed_expressions_return_none(source):
    assert parse_expression(source.encode()) is None


def test_scan_extracts_labels_expression_and_terms_from_tags_and_notices(spark):
    cases = {
        "é /* SPDX-License-Identifier: mit or CC-BY-4.0 */": (
            "cc-by,mit",
            "mit OR CC-BY-4.0",
            "permissive",
            1,
        ),
        "Under the MIT\n# License or the GNU General Public License.": (
            "gpl,mit",
            "mit OR gpl",
            "permissive",
            63 / 64,
        ),
        "CC BY-NC 4.0; Apache License.": (
            "apache,cc-by,cc-by-nc",
            "cc-by-nc AND apache",
            "restricted",
            127 / 128,
        ),
        "All rights reserved. BSD license": (
            "bsd,proprietary",
            "bsd",
            "permissive",
            31 / 32,
        ),
        "All rights reserved.": ("proprietary", "proprietary", "restricted", 7 / 8),
        "SPDX-License-Identifier: (MIT": ("", None, None, 0),
        "submit license, mit licenses, SPDX-License-Identifier": ("", None, None, 0),
    }
    summary_expr = "(array_join(labels, ','), expression, terms, score) AS summary"
    scanned = scan_licenses(documents(spark, list(cases))).selectExpr(
        "doc_id", summary_expr
    )
    assert collect_by_doc_id(scanned, "summary") == list(cases.values())
