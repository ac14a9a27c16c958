"""A lexer that extracts names and their assigned literals from source code and configuration.

One lexer handles all syntaxes, since a document may mix them and rarely declares which it uses. It supports:

- assignment operators in code, shell, INI, YAML and JSON, such as ``name = value`` and ``"name": value``;
- XML elements, and entries with a ``name`` or ``key`` followed by a ``value``;
- calls such as ``setName(value)`` and ``put("name", value)``;
- the directives ``#define``, ``ENV`` and ``setenv``, and passwords in URLs.

A value may be a concatenation, a template or a YAML block, and may span lines. Runtime is linear in text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

# Every assignment contains a match for this pattern, so texts without one can skip lexing.
ASSIGNMENT_PREFILTER = r"[:=]|</|\S\(|(#define|ENV|setenv)[ \t]"
WORDS_OR_CODE = re.compile(
    r"[^\W\d]++(?:\.[^\W\d]++)*+[.!?]?|[\w,.]++(?: [\w,.!?]++){4,}+"
)

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""(?: < | (?<![\w.-]) ) (?i:name|key) ["']? [ \t]*+ [:=>] [ \t]*+ ["']? (?P<entry>{_NAME})
        (?:</\w++>)? [\s"',<]++ (?i:value) ["']? [ \t]*+ [:=>]
    | <(?P<tag>{_NAME})>(?P<content>[^<\n]++)</
    | ^[ \t]*+ (?:\#define|ENV|setenv) [ \t]++ (?P<directive>{_NAME}) [ \t]++ (?!=)
    | (?<![\w.-]) [-.]*+ (?P<name>{_NAME}) (?:
        ["']?\]? [ \t]*+ (?: :[ \t]*+\w++[ \t]++= | := | => | =(?!=) | :(?![:/]) )
        | (?P<call>\() (?: \s*+ ["'] (?P<argument>{_NAME}) ["'] \s*+ , )? \s*+ )
    | ://[^\s:/@]++:(?P<url_password>[^\s/@]++)@""",
    re.VERBOSE | re.MULTILINE,
)
_SETTER = re.compile(r"(?:[Ss]et|[Ww]ith)(?:_|(?=[A-Z]))(\w++)")
_KEYED_CALL = re.compile(r"(?i)set|put|add|get|define|option|config|env")

# ``more`` matches a concatenation operator after the operand. A string may also continue in an adjacent literal.
_OPERAND = re.compile(
    r"""[ \t]*+ (?: (?P<opened>\(\s*+)? [bfru]? (?P<quote>(?P<long>"{3}|'{3}|`)|["'])
        (?P<string>(?:\\.|(?!(?P=quote))(?(long)[^\\]|[^\\\n]))*+) (?P=quote)
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;:=&<>(){}\[\]])++=*+) (?![(\[]) )
    (?P<more> [ \t]*+ (?:\+|\|\|) (?:\s++(?=["']))? | \s*+ \+ (?=[ \t]++["']) | [ \t]*+ \\\r?\n (?=[ \t]*+["']) )?""",
    re.VERBOSE,
)
_NEXT_STRING = re.compile(r"""\s*+(?=[bfru]?["'])""")
_BLOCK = re.compile(
    r"[ \t]*+[|>][+-]?[ \t]*+\r?\n(?P<indent> ++)(?P<lines>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]++)*+)"
)
_INTERPOLATION = re.compile(r"\$?\{([\w.]++)\}|\$(\w++)")

# Values can contain nested assignments, e.g. a block that embeds a whole file. Beyond this depth only a value's
# first operand is parsed, to avoid rescanning the text once per nesting level.
_MAX_NESTED_VALUES = 4


@dataclass(eq=False)
class Assignment:
    """An assigned ``name``, the spans of its ``literals`` and the earlier assignments it references (``sources``)."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in a text, in order. A name in a value resolves to its most recent assignment."""
    symbols: dict[str, Assignment] = {}
    enclosing_ends: list[int] = []
    for target in _TARGET.finditer(text):
        if target["url_password"]:
            yield Assignment("password", [target.span("url_password")])
        elif target["tag"]:
            yield Assignment(target["tag"], [target.span("content")])
        elif name := _assigned_name(target):
            assignment = Assignment(name)
            enclosing_ends = [end for end in enclosing_ends if end > target.start()]
            parse_all = len(enclosing_ends) < _MAX_NESTED_VALUES
            end = _parse_value(text, target.end(), symbols, assignment, parse_all)
            if parse_all:
                enclosing_ends.append(end)
            symbols[name] = assignment
            yield assignment


def _assigned_name(target: re.Match[str]) -> str | None:
    """Return the assigned name, or None for a call that is neither a setter nor a key-value call."""
    if not target["call"]:
        return target["entry"] or target["directive"] or target["name"]
    method = target["name"].rpartition(".")[2]
    if target["argument"]:
        return target["argument"] if _KEYED_CALL.match(method) else None
    setter = _SETTER.fullmatch(method)
    return setter[1] if setter else None


def _parse_value(
    text: str,
    start: int,
    symbols: Mapping[str, Assignment],
    assignment: Assignment,
    parse_all: bool,
) -> int:
    """Parse the value at ``start`` (only its first operand unless ``parse_all``) and return the end offset."""
    if parse_all and (block := _BLOCK.match(text, start)):
        assignment.literals.append(block.span("lines"))
        return block.end()
    in_parens = False
    while operand := _OPERAND.match(text, start):
        _parse_operand(operand, symbols, assignment)
        in_parens = in_parens or bool(operand["opened"])
        adjacent = _NEXT_STRING.match(text, operand.end()) if in_parens else None
        start = (adjacent or operand).end()
        if not (parse_all and (adjacent or operand["more"])):
            break
    return start


def _parse_operand(
    operand: re.Match[str], symbols: Mapping[str, Assignment], assignment: Assignment
) -> None:
    """Record an operand as symbol references or a literal. Unquoted plain words are skipped as prose or code."""
    group = "string" if operand["quote"] else "bare"
    value = operand[group]
    names = [braced or plain for braced, plain in _INTERPOLATION.findall(value)]
    sources = [
        symbols[name]
        for name in (names if operand["quote"] else [value, *names])
        if name in symbols
    ]
    if sources:
        assignment.sources += sources
    elif operand["quote"] or not (
        WORDS_OR_CODE.fullmatch(value) or _INTERPOLATION.fullmatch(value)
    ):
        assignment.literals.append(operand.span(group))
