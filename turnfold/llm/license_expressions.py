"""Evaluate licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0``.

Under ``OR`` the freer licence applies and under ``AND`` the stricter. ``WITH`` names an exception, which weakens a
copyleft. ``WITH`` binds tightest and ``OR`` loosest, as in SPDX.
"""

import re
from typing import NamedTuple

# License families by category, from most restrictive to most permissive.
LICENSE_CATEGORIES = {
    "restricted": "proprietary busl sspl cc-by-nc cc-by-nd cc-by-nc-sa cc-by-nc-nd",
    "unknown": "",
    "copyleft": "gpl agpl gfdl eupl odbl cc-by-sa",
    "weak-copyleft": "lgpl mpl epl cddl",
    "permissive": "mit apache bsd isc zlib bsl psf cc-by",
    "public-domain": "cc0 unlicense 0bsd public-domain",
}

_PERMISSIVENESS_ORDER = list(LICENSE_CATEGORIES)
_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in LICENSE_CATEGORIES.items()
    for family in families.split()
}
_OPERATOR_PRECEDENCE = {"(": 0, "OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)


class LicenseExpression(NamedTuple):
    text: str
    families: list[str]
    terms: str
    end: int


def get_license_family(identifier: str) -> str:
    """Lowercase a license identifier and strip its version, e.g. ``GPL-3.0-or-later`` becomes ``gpl``."""
    return re.sub(r"[-v]\d.*|\+$", "", identifier.lower())


def most_restrictive(*categories: str) -> str:
    return min(categories, key=_PERMISSIVENESS_ORDER.index)


def parse_expression(source: bytes, start: int = 0) -> LicenseExpression | None:
    """Evaluate the expression at ``start`` with the shunting-yard algorithm. Return ``None`` if it is malformed.

    Parsing stops at the end of the line or at the first unexpected token, such as a comment terminator.
    """
    tokens = []
    families = []
    operators = []
    operands = []
    depth = 0
    expects_operand = True

    def apply_operators(min_precedence: int) -> None:
        while operators and _OPERATOR_PRECEDENCE[operators[-1]] >= min_precedence:
            right, left = operands.pop(), operands.pop()
            operands.append(_combine(operators.pop(), left, right))

    while match := _TOKEN_PATTERN.match(source, start):
        token = match[1].decode()
        token = token.upper() if token.upper() in _OPERATOR_PRECEDENCE else token
        if expects_operand and token == "(":
            operators.append(token)
            depth += 1
        elif expects_operand and token not in (*_OPERATOR_PRECEDENCE, ")"):
            if tokens[-1:] != ["WITH"]:
                families.append(get_license_family(token))
            operands.append(
                _CATEGORY_BY_FAMILY.get(get_license_family(token), "unknown")
            )
            expects_operand = False
        elif not expects_operand and token == ")" and depth:
            apply_operators(_OPERATOR_PRECEDENCE["OR"])
            operators.pop()
            depth -= 1
        elif not expects_operand and _OPERATOR_PRECEDENCE.get(token):
            apply_operators(_OPERATOR_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        else:
            break
        tokens.append(token)
        start = match.end()
    if expects_operand or depth:
        return None
    apply_operators(_OPERATOR_PRECEDENCE["OR"])
    return LicenseExpression(
        " ".join(tokens).replace("( ", "(").replace(" )", ")"),
        families,
        operands[0],
        start,
    )


def _combine(operator: str, left: str, right: str) -> str:
    if operator == "WITH":
        return "weak-copyleft" if left == "copyleft" else left
    return (
        most_restrictive(left, right)
        if operator == "AND"
        else max(left, right, key=_PERMISSIVENESS_ORDER.index)
    )
