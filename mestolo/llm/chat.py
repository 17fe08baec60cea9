"""Chat formatting with compiled templates and a loss mask.

A template is text with ``{{ value }}``, ``{% for m in messages %}``,
``{% if test %}``, ``{% else %}`` and ``{% generation %}`` blocks. It is parsed
into a tree, constant parts are folded, and Python closures are made from it
that render one conversation piece by piece. Values can only be names, their
attributes, strings, numbers and comparisons of these, so a template can do
nothing else. Text inside ``generation`` is what a model learns to write.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_TEMPLATE = ("{% for m in messages %}<|start|>{{ m.role }}<|text|>{% if m.role == 'assistant' %}{% generation %}{{ m.text }}"
                 "{% endgeneration %}{% else %}{{ m.text }}{% endif %}<|end|>{% endfor %}")
#: Strings with a meaning to this template or to models; none has another's first character inside.
CONTROLS = ("<|start|>", "<|text|>", "<|end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: Put after the first character of a control string to disarm it.
SHIELD = "\u2060"

Chunk = tuple[str, bool]
Render = Callable[[dict], Iterator[Chunk]]
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt}
TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)


def _pattern(shields: str) -> re.Pattern:
    return re.compile("|".join(f"(?<={re.escape(c[0])}){SHIELD}{shields}(?={re.escape(c[1:])})" for c in CONTROLS))


_ARMED, _SHIELDED = _pattern("*"), _pattern("+")


def escape(text: str) -> str:
    """Disarm all control strings in a text: each gets one more shield after its first character."""
    return _ARMED.sub(lambda m: m[0] + SHIELD, text)


def unescape(text: str) -> str:
    return _SHIELDED.sub(lambda m: m[0][1:], text)


def compile_value(source: str) -> tuple[bool, Callable[[dict], object]]:
    """(constant, function of the variables) for an expression of a template."""

    def build(node: ast.expr) -> tuple[bool, Callable[[dict], object]]:
        match node:
            case ast.Constant(value=value):
                return True, lambda names: value
            case ast.Name(id=name):
                return False, lambda names: names[name]
            case ast.Attribute(value=of, attr=name):
                inner = build(of)[1]
                return False, lambda names: inner(names)[name]
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
                (fixed_a, a), (fixed_b, b), test = build(left), build(right), COMPARE[type(op)]
                if fixed_a and fixed_b:
                    value = test(a({}), b({}))
                    return True, lambda names: value
                return False, lambda names: test(a(names), b(names))
        raise ValueError(f"not allowed in a template: {source}")

    return build(ast.parse(source.strip(), mode="eval").body)


@dataclass
class _Block:
    kind: str
    value: str
    body: list
    other: list


def parse(template: str) -> list:
    """Syntax tree: strings, ``{{ }}`` values and nested blocks."""
    root = _Block("root", "", [], [])
    open_blocks, into = [root], [root.body]
    for part in TAGS.split(template):
        if part.startswith("{{"):
            into[-1].append(_Block("value", part[2:-2], [], []))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ("for", "if", "generation"):
                block = _Block(word, rest, [], [])
                into[-1].append(block)
                open_blocks.append(block)
                into.append(block.body)
            elif word == "else" and open_blocks[-1].kind == "if":
                into[-1] = open_blocks[-1].other
            elif word == "end" + open_blocks[-1].kind:
                open_blocks.pop()
                into.pop()
            else:
                raise ValueError(f"unexpected {part}")
        elif part:
            into[-1].append(part)
    if len(open_blocks) > 1:
        raise ValueError(f"{open_blocks[-1].kind} is not closed")
    return root.body


def compile_template(template: str) -> Render:
    """A function from variables to chunks of text, each with whether a model learns it."""

    def as_render(part: Render | str, learned: bool) -> Render:
        if isinstance(part, str):
            chunks = ((part, learned),) if part else ()
            return lambda names: iter(chunks)
        return part

    def sequence(nodes: list, learned: bool) -> Render | str:
        parts: list[Render | str] = []
        for node in nodes:
            part = one(node, learned)
            if isinstance(part, str) and parts and isinstance(parts[-1], str):
                parts[-1] += part
            elif part != "":
                parts.append(part)
        if len(parts) < 2:
            return parts[0] if parts else ""
        steps = [as_render(part, learned) for part in parts]
        return lambda names: (chunk for step in steps for chunk in step(names))

    def one(node: str | _Block, learned: bool) -> Render | str:
        if isinstance(node, str):
            return node
        if node.kind == "generation":
            part = sequence(node.body, True)
            return part if learned else as_render(part, True)
        if node.kind == "for":
            name, _, source = node.value.partition(" in ")
            name, items, body = name.strip(), compile_value(source)[1], as_render(sequence(node.body, learned), learned)
            return lambda names: (chunk for item in items(names) for chunk in body({**names, name: item}))
        fixed, value = compile_value(node.value)
        if node.kind == "value":
            return str(value({})) if fixed else lambda names: iter(((str(value(names)), learned),))
        if fixed:
            return sequence(node.body if value({}) else node.other, learned)
        then, other = (as_render(sequence(nodes, learned), learned) for nodes in (node.body, node.other))
        return lambda names: then(names) if value(names) else other(names)

    return as_render(sequence(parse(template), False), False)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """(conv_id, part, text, learned): each conversation's formatted text in numbered parts.

    ``turns`` has conv_id, turn, role and text; turns are ordered by number,
    then role and text, nulls first. Null roles and texts are empty. The parts
    in order are the whole text. Conversations are rendered as a stream, so
    one of any length needs the memory of one turn.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        ahead = next(rows, None)

        def messages(conversation) -> Iterator[dict]:
            nonlocal ahead
            while ahead is not None and ahead[0] == conversation:
                _, role, text = ahead
                yield {"role": escape(role), "text": escape(text)}
                ahead = next(rows, None)

        out: list[tuple] = []
        size = 0
        while ahead is not None:
            conversation = ahead[0]
            for part, (text, learned) in enumerate(run({"messages": messages(conversation)})):
                out.append((conversation, part, text, learned))
                size += len(text)
                if size > 1 << 22:
                    yield batch_of(out)
                    out, size = [], 0
        yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.bool_()))],
                                          ["conv_id", "part", "text", "learned"])

    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(render, "conv_id long, part long, text string, learned boolean")
