"""Compile a chat template into closures that render one turn at a time and mark the spans a model should generate."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

from fleetsift.llm import template_syntax as syntax


class Turn(NamedTuple):
    """The template context: one message and its index among the `length` messages of its conversation."""

    role: str
    content: str
    place: int
    length: int


_VARIABLE_GETTERS: dict[str, Callable[[Turn], syntax.Value]] = {
    "message.role": attrgetter("role"),
    "message.content": attrgetter("content"),
    "loop.first": lambda turn: turn.place == 0,
    "loop.last": lambda turn: turn.place == turn.length - 1,
    "loop.index0": attrgetter("place"),
    "loop.index": lambda turn: turn.place + 1,
    "loop.length": attrgetter("length"),
}


class RenderBuffer:
    """Accumulates rendered text and its generation spans, given as code point offsets."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    def mark_from(self, start: int) -> None:
        """Add a span from `start` to the end of the buffer, merging adjacent or overlapping spans."""
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        if start < self.length:
            self.spans.append((start, self.length))


class Escaper:
    """Escapes control tokens by inserting a backslash after their first character, leaving other text unchanged.

    Text that matches a control token apart from its backslashes also gets an extra one, so escaping is reversible.
    """

    def __init__(self, controls: Sequence[str]) -> None:
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise syntax.TemplateError(
                "A control string needs two characters or more, and can't hold a backslash."
            )
        patterns = (
            f"{re.escape(first)}(?={''.join(rf'\\*+{re.escape(c)}' for c in rest)})"
            for first, *rest in controls
        )
        self._start = re.compile(f"({'|'.join(patterns) or '(?!)'})")
        self._defused = re.compile(rf"{self._start.pattern}\\")

    def escape(self, text: str) -> str:
        return self._start.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._defused.sub(r"\1", text)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control tokens (`controls`) that only the template may emit.

    To parse rendered text, `turn_pattern` must match a single turn. Its last group captures the text, and is either
    named after the role or follows a group named `role`.
    """

    template: str
    controls: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, syntax.Value] = field(default_factory=dict)

    def compile(self) -> Callable[[Turn, RenderBuffer], None]:
        """Compile the template into a function that renders one turn.

        Content before the loop is rendered with the first turn, and content after it with the last. Turns are
        independent, so a conversation can be rendered in any number of segments.
        """
        parts = syntax.fold(syntax.parse(self.template, self.constants)).parts
        loop_indices = [
            index for index, part in enumerate(parts) if isinstance(part, syntax.Loop)
        ]
        if len(loop_indices) != 1:
            raise syntax.TemplateError(
                "A template must loop over the messages once, and not within generation tags."
            )
        empty_block, (loop_index,) = syntax.Block(()), loop_indices
        prefix = syntax.Choice(
            syntax.Field("loop.first"), syntax.Block(parts[:loop_index]), empty_block
        )
        suffix = syntax.Choice(
            syntax.Field("loop.last"),
            syntax.Block(parts[loop_index + 1 :]),
            empty_block,
        )
        return _statement(
            syntax.Block((prefix, *parts[loop_index].body.parts, suffix)),
            Escaper(self.controls),
        )

    def reader(self) -> Callable[[str], Iterator[tuple[str, str]]]:
        """Return a function that parses rendered text into the role and original text of each turn."""
        pattern = re.compile(self.turn_pattern, re.DOTALL)
        unescape = Escaper(self.controls).unescape

        def read_turns(rendered: str) -> Iterator[tuple[str, str]]:
            for turn in pattern.finditer(rendered):
                role = turn.groupdict().get("role")
                yield turn.lastgroup if role is None else unescape(role), unescape(
                    turn[turn.lastgroup]
                )

        return read_turns


def _statement(
    node: syntax.Node, escaper: Escaper
) -> Callable[[Turn, RenderBuffer], None]:
    match node:
        case syntax.Output(syntax.Constant(text)):
            return lambda turn, buffer: buffer.write(text)
        case syntax.Output(text):
            evaluate = _expression(text)
            return lambda turn, buffer: buffer.write(escaper.escape(evaluate(turn)))
        case syntax.Choice(test, then, otherwise):
            condition = _expression(test)
            if_true = _statement(then, escaper)
            if_false = _statement(otherwise, escaper)
            return lambda turn, buffer: (if_true if condition(turn) else if_false)(
                turn, buffer
            )
        case syntax.Block(parts):
            statements = [_statement(part, escaper) for part in parts]

            def render_block(turn: Turn, buffer: RenderBuffer) -> None:
                for statement in statements:
                    statement(turn, buffer)

            return statements[0] if len(statements) == 1 else render_block
        case syntax.Generation(body):
            render_body = _statement(body, escaper)

            def render_generation(turn: Turn, buffer: RenderBuffer) -> None:
                start = buffer.length
                render_body(turn, buffer)
                buffer.mark_from(start)

            return render_generation
    raise syntax.TemplateError("A loop can't stand within generation tags.")


def _expression(node: syntax.Node) -> Callable[[Turn], syntax.Value]:
    match node:
        case syntax.Constant(value):
            return lambda turn: value
        case syntax.Field(name):
            return _VARIABLE_GETTERS[name]
        case syntax.Choice(test, then, otherwise):
            condition, if_true, if_false = map(_expression, (test, then, otherwise))
            return lambda turn: (if_true if condition(turn) else if_false)(turn)
    function = syntax.OPERATIONS[node.symbol][0]
    operands = [*map(_expression, node.operands)]
    return lambda turn: function(*[operand(turn) for operand in operands])


INSTRUCT = ChatFormat(
    template="""{{ bos_token }}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                {{ '[INST] ' + message.content + ' [/INST]' }}
            {%- elif message.role == 'assistant' -%}
                {{ ' ' }}{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- elif message.role == 'system' -%}
                [SYSTEM]{{ message.content }}[/SYSTEM]
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/ROLE]
            {%- endif -%}
        {%- endfor -%}
        {{ ' ' if add_generation_prompt else '' }}""",
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SYSTEM]",
        "[/SYSTEM]",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
    turn_pattern=(
        r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>|\[SYSTEM\](?P<system>.*?)\[/SYSTEM\]"
        r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/ROLE\]"
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)

HEADERS = ChatFormat(
    template="""<|begin|>
        {%- for message in messages -%}
            {{ '<|role|>' + message.role + '<|text|>\\n' }}
            {%- if message.role == 'assistant' and (loop.last or not only_last_answer) -%}
                {% generation %}{{ message.content }}<|end|>{% endgeneration %}
            {%- else -%}
                {{ message.content }}<|end|>
            {%- endif -%}
        {%- endfor -%}
        {% if add_generation_prompt %}{{ '<|role|>assistant<|text|>\\n' }}{% endif %}""",
    controls=("<|begin|>", "<|role|>", "<|text|>", "<|end|>"),
    turn_pattern=r"<\|role\|>(?P<role>.*?)<\|text\|>\n(?P<text>.*?)<\|end\|>",
    constants={"only_last_answer": False, "add_generation_prompt": False},
)
