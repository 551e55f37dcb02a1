"""Find the literals assigned to each name in source code and configuration files, regardless of language.

Supported syntax: ``name = value`` with ``=``, ``:``, ``:=`` or ``=>``, quoted keys, subscripts, type annotations,
command-line options, calls such as ``define("NAME", value)`` and ``setName(value)``, XML elements, and key/value
attributes. A value is a concatenation of literals and references; references resolve to constants assigned earlier in
the text. A name can also be assigned the items of a list or tuple, a single item through unpacking, the default of a
lookup such as ``getenv("NAME", default)``, or the indented lines below a YAML key.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TYPE = r"[A-Za-z&][\w.&<>\[\]?]*+"
_TARGET = re.compile(
    rf"""
      <(?P<element>{_NAME})>(?=[^<>]*+</)
    | \b (?:name|key)=["'](?P<entry>{_NAME})["'] \s++ value=
    | \b (?:define|setenv|putenv|put|set|setProperty|setdefault) \( \s*+ ["'](?P<argument>{_NAME})["'] \s*+ , \s*+
    | \b (?:set|with) (?P<property>\w++) \( \s*+
    | (?<![\w.-]) [.-]*+ (?P<name>{_NAME}) ["']?+ \]?+ [ \t]*+
      (?: :[ \t]*+{_TYPE}[ \t]++=(?=[ \t]) | := | => | =(?![=~]) | :(?!:|//) ) [ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND = re.compile(
    rf"""
    (?:\(\s*+)?+
    (?:
        [rbufRBUF@]{{0,2}} (?:
            (?P<fence>\"\"\"|''') (?P<block>(?s:.*?)) (?P=fence)
          | (?P<quote>["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
        )
      | (?P<sigil>\$[{{(]?+)?+ (?P<reference>{_NAME}) (?(sigil)[}})]?+|(?=[\s,;)}}\]]|\+[\s"']|$))
      | (?P<bare>[^\s"'`,;<>(){{}}\[\]]++) (?![(\[])
    )
    """,
    re.VERBOSE | re.ASCII,
)
_FIELD = re.compile(r"""(?P<quote>\\?+["'])?+(?P<content>[^\s"'`,;&=:<>\\]*+=*+)""")
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?+(?=[ \t]*+["'$])|\|\|)\s*+|[ \t]++(?=["'])|(?=\$)"""
)
_INTERPOLATION = re.compile(
    rf"\$?\{{\{{?+ *+({_NAME}) *+\}}\}}?+|\$([A-Za-z_]\w*+)", re.ASCII
)
_RECEIVER_PREFIX = re.compile(r"^(?:self|this|cls)\.")
_MAY_ASSIGN = re.compile(r"[=:(<]")
_SEQUENCE = re.compile(
    r"(?:\[|(?P<look_up>(?:\w++\.)*+(?i:getenv|get|env|fetch|getProperty|getOrDefault))?\()\s*+"
)
_ITEM_TERMINATOR = re.compile(
    r"\s*+(?P<comma>,)\s*+|\s*+[)\]]|[ \t\r]*+(?:[;#]|$)", re.MULTILINE
)
_FALLBACK_OPERATOR = re.compile(r"[ \t]*+(?:or\b|\|\||\?\?)[ \t]*+")
_PRECEDING_TARGETS = re.compile(rf"[ \t]*+(?:{_NAME}[ \t]*+,[ \t]*+)++", re.ASCII)
_YAML_KEY_INDENT = re.compile(r"""( *+(?:- ++)?)["']?""")
_YAML_BLOCK_START = re.compile(r"(?P<block>[|>][+-]?)?[ \t\r]*+\n")
_INDENTED_LINE = re.compile(
    r"(?P<margin> *+)(?P<dash>- ++)?(?P<content>[^\r\n]*+)\r?(?:\n|\Z)"
)


class Literal(NamedTuple):
    """The span of a literal's content, as code point offsets with an exclusive end."""

    start: int
    end: int
    quoted: bool


class AssignedLiteral(NamedTuple):
    """A literal within the value assigned to ``name``; ``length`` is the full value's length in characters."""

    name: str
    literal: Literal
    length: int


@dataclass(eq=False)
class _Value:
    literals: list[Literal] = field(default_factory=list)
    constants: list["_Value"] = field(default_factory=list)
    length: int = 0


def find_assigned_literals(
    text: str, weight_fn: Callable[[str], float]
) -> Iterator[AssignedLiteral]:
    """Yield each literal assigned to a positively weighted name once, paired with its highest-weighted name."""
    weighted = [
        (weight_fn(name), name, value)
        for name, value in _iter_assignments(text, weight_fn)
    ]
    visited = set()
    for _, name, root in sorted(
        (entry for entry in weighted if entry[0] > 0), key=lambda entry: -entry[0]
    ):
        stack = [root]
        while stack:
            if (value := stack.pop()) not in visited:
                visited.add(value)
                stack.extend(value.constants)
                yield from (
                    AssignedLiteral(name, literal, root.length)
                    for literal in value.literals
                )


def _iter_assignments(
    text: str, weight_fn: Callable[[str], float]
) -> Iterator[tuple[str, _Value]]:
    constants: dict[str, _Value] = {}
    parsed_end = prev_end = yaml_end = 0
    for target in _TARGET.finditer(text) if _MAY_ASSIGN.search(text) else ():
        name, position = target[target.lastgroup], target.end()
        # The first target on a line is preceded by indentation or by the other targets of an unpacking.
        line_start = text.rfind("\n", prev_end, target.start()) + 1
        prefix = (
            text[line_start : target.start()] if line_start or not prev_end else "="
        )
        prev_end = position
        # A value nested in another one, such as a connection string or query string, ends at the next field.
        if is_nested := target.start() < parsed_end:
            value, end = _read_field(text, position)
            pairs = [(name, value)]
        elif (header := _YAML_BLOCK_START.match(text, position)) and (
            indent := _YAML_KEY_INDENT.fullmatch(prefix)
        ):
            pairs, end = [(name, _Value())], position
            if weight_fn(name) > 0 and position >= yaml_end:
                values, yaml_end = _read_yaml_block(
                    text, header, len(indent[1]), constants
                )
                pairs += [(name, value) for value in values]
        else:
            names = (
                [*re.findall(_NAME, prefix), name]
                if _PRECEDING_TARGETS.fullmatch(prefix)
                else [name]
            )
            pairs, end = _read_assigned_values(text, position, names, constants)
        parsed_end = max(parsed_end, end)
        for name, value in pairs:
            literal_length = sum(
                literal.end - literal.start for literal in value.literals
            )
            value.length = min(
                literal_length + sum(constant.length for constant in value.constants),
                len(text),
            )
            if not is_nested:
                constants[_RECEIVER_PREFIX.sub("", name)] = value
            yield name, value


def _read_assigned_values(
    text: str, position: int, names: list[str], constants: dict[str, _Value]
) -> tuple[list[tuple[str, _Value]], int]:
    """Return (name, value) pairs and the end offset. If item and name counts differ, the last name gets all items."""
    opener = _SEQUENCE.match(text, position)
    if opener or len(names) > 1:
        items, end = _read_items(text, opener.end() if opener else position, constants)
        if items and opener and opener["look_up"]:
            if fallback := _FALLBACK_OPERATOR.match(text, end):
                default, end = _read_value(text, fallback.end(), constants)
                items.append(default)
            return [(names[-1], item) for item in items[1:] or [_Value()]], end
        if len(items) == len(names):
            return list(zip(names, items)), end
        if items and opener:
            return [(names[-1], item) for item in items], end
    value, end = _read_value(text, position, constants)
    return [(names[-1], value)], end


def _read_items(
    text: str, position: int, constants: dict[str, _Value]
) -> tuple[list[_Value], int]:
    """Parse comma-separated values up to a closing bracket, the end of the line or anything but a plain value."""
    items, has_more = [], True
    while has_more and not _TARGET.match(text, position):
        value, end = _read_value(text, position, constants)
        if end == position or not (terminator := _ITEM_TERMINATOR.match(text, end)):
            break
        items.append(value)
        position = terminator.end()
        has_more = terminator["comma"]
    return items, position


def _read_yaml_block(
    text: str, header: re.Match, indent: int, constants: dict[str, _Value]
) -> tuple[list[_Value], int]:
    """Return the scalar or list items below a YAML key and their end offset. A block scalar is a single value."""
    values, spans, position = [], [], header.end()
    while position < len(text) and (line := _INDENTED_LINE.match(text, position)):
        start = line.start("content")
        end = line.start("content") + len(line["content"].rstrip())
        if start < end:
            if (
                len(line["margin"]) + bool(line["dash"] and not header["block"])
                <= indent
            ):
                break
            if header["block"]:
                spans.append((line.end("margin"), end))
            else:
                value, value_end = _read_value(text, start, constants)
                if value_end != end or text[end - 1] == ":":
                    break
                values.append(value)
        position = line.end()
    return (
        [_Value([Literal(spans[0][0], spans[-1][1], quoted=True)])] if spans else values
    ), position


def _read_field(text: str, position: int) -> tuple[_Value, int]:
    match = _FIELD.match(text, position)
    return (
        _Value(
            [Literal(*match.span("content"), bool(match["quote"]))]
            if match["content"]
            else []
        ),
        match.end(),
    )


def _read_value(
    text: str, position: int, constants: dict[str, _Value]
) -> tuple[_Value, int]:
    value = _Value()
    while operand := _OPERAND.match(text, position):
        kind = next(
            kind
            for kind in ("block", "string", "reference", "bare")
            if operand[kind] is not None
        )
        start, end = operand.span(kind)
        if kind in ("block", "string"):
            _add_interpolated_string(value, text, start, end, constants)
        elif constant := constants.get(_RECEIVER_PREFIX.sub("", operand[kind])):
            value.constants.append(constant)
        elif not operand["sigil"]:
            value.literals.append(Literal(start, end, quoted=False))
        position = operand.end()
        if not (operator := _CONCAT_OPERATOR.match(text, position)):
            break
        position = operator.end()
    return value, position


def _add_interpolated_string(
    value: _Value, text: str, start: int, end: int, constants: dict[str, _Value]
) -> None:
    """Add a string's interpolated constants and the literal segments around them to ``value``."""
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        if constant := constants.get(
            _RECEIVER_PREFIX.sub("", placeholder[1] or placeholder[2])
        ):
            value.constants.append(constant)
            if start < placeholder.start():
                value.literals.append(Literal(start, placeholder.start(), quoted=True))
            start = placeholder.end()
    if start < end:
        value.literals.append(Literal(start, end, quoted=True))
