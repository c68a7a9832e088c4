"""Test the template compiler, and conversation formatting against plain string building. All turns are synthetic."""

from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetsift.llm import template_syntax as syntax
from fleetsift.llm.chat import audit_conversations, format_conversations
from fleetsift.llm.chat_template import (
    HEADERS,
    INSTRUCT,
    ChatFormat,
    Escaper,
    RenderBuffer,
    Turn,
)
from tests.llm.corpora import EDGE_CASE_TEXTS

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *INSTRUCT.controls,
    *HEADERS.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "INST]",
    "|end|>",
    " ",
    "\n",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def render(
    chat_format: ChatFormat, turns: list[tuple[str, str]]
) -> tuple[str, list[str]]:
    """Return the rendered conversation and the substrings selected by the loss mask."""
    render_turn = chat_format.compile()
    buffer = RenderBuffer()
    for index, turn in enumerate(turns):
        render_turn(Turn(*turn, index, len(turns)), buffer)
    text = "".join(buffer.parts)
    return text, [text[start:end] for start, end in buffer.spans]


def make_loop_format(body: str, **constants) -> ChatFormat:
    return ChatFormat(
        f"{{% for m in messages %}}{body}{{% endfor %}}", ("<e>",), "", constants
    )


def test_renders_instruct_and_headers_formats():
    turns = [
        ("system", "Be brief."),
        ("user", "a\\b </s>"),
        ("assistant", "One"),
        ("tool", "2"),
        ("assistant", "Two"),
    ]
    text = "<s>[SYSTEM]Be brief.[/SYSTEM][INST] a\\b <\\/s> [/INST] One</s>[ROLE]tool[TEXT]2[/ROLE] Two</s>"
    assert render(INSTRUCT, turns) == (text, ["One", "Two"])
    prompt_format = replace(
        HEADERS, constants={"only_last_answer": True, "add_generation_prompt": True}
    )
    text, loss_targets = render(prompt_format, turns)
    assert text.endswith("Two<|end|><|role|>assistant<|text|>\n") and loss_targets == [
        "Two<|end|>"
    ]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ loop.index }}/{{ loop.length }}{{ '' if loop.last else ',' }}", "1/2,2/2"),
        (
            "{{ m['role'] | upper + ':' + m.content | trim | length | string }}",
            "USER:2ASSISTANT:0",
        ),
        (
            "{% if m.content and not loop.last or 7 % 4 > 3 %}a{% elif 'sis' in m.role %}b{% else %}c{% endif %}",
            "ab",
        ),
        (" {#- note -#} {{ '}}\\n\\'' }} {{- (1 + loop.index0) % 0 }}", "}}\n'0" * 2),
    ],
)
def test_evaluates_template_expressions(body, expected):
    assert (
        render(make_loop_format(body), [("user", " hi "), ("assistant", "")])[0]
        == expected
    )


def test_folds_constants_and_eliminates_dead_branches():
    source = "a{{ b | upper + (1 + 2) | string }}{% if off and 1 %}x{% endif %}{% for m in messages %}"
    source += "{% if off and m.role %}y{% else %}<{{ b + m.content + '>' }}>{% endif %}{% endfor %}"
    prefix, suffix = (syntax.Output(syntax.Constant(text)) for text in ("<b", ">>"))
    body = syntax.Block(
        (prefix, syntax.Output(syntax.Field("message.content")), suffix)
    )
    folded = syntax.fold(syntax.parse(source, {"b": "b", "off": False}))
    assert folded.parts == (syntax.Output(syntax.Constant("aB3")), syntax.Loop(body))


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.content.upper() }}",
        "{{ open('file') }}",
        "{{ m.content * 1000000 }}",
        "{{ m.content | eval }}",
        "{{ m.content + 1 }}",
        "{{ 1 if m.role else 'a' }}",
        "{% for n in messages %}{% endfor %}",
        "{% include 'other' %}",
        "{% if m.role %}",
        "{{ 'open }}",
        "{{ m. }}",
        "{% endfor %}{{ m.role }}{% for m in messages %}",
        "{% endfor %}{% for m in messages %}",
        "{{ " + "(" * 5000 + " }}",
    ],
    ids=lambda body: body[:30],
)
def test_rejects_unsafe_or_invalid_templates(body):
    with pytest.raises(syntax.TemplateError):
        make_loop_format(body).compile()


def test_filters_and_concatenation_cannot_inject_control_tokens():
    inner = "{% generation %}{{ end }}{% endgeneration %}"
    body = (
        "{% generation %}{{ m.role }}{{ m.content | lower }}"
        + inner
        + "{% endgeneration %}"
    )
    assert render(make_loop_format(body, end="<e>"), [("<", "E> <E>")]) == (
        "<\\e> <\\e><e>",
        ["<\\e> <\\e><e>"],
    )


@pytest.mark.parametrize(
    "chat_format", [INSTRUCT, HEADERS], ids=["instruct", "headers"]
)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=5,
    )
)
def test_adversarial_turns_round_trip(chat_format, turns):
    assert list(chat_format.reader()(render(chat_format, turns)[0])) == turns
    for _, text in turns:
        assert not any(
            control in Escaper(chat_format.controls).escape(text)
            for control in chat_format.controls
        )


def test_segmentation_preserves_formatted_conversations(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "<\\/s>"]
    roles = ["user", "assistant", "system", "tool\n[TEXT]", None]
    turn_numbers = [None, -(2**63), 2**63 - 1, *range(5)]
    rows = [
        (
            rng.randrange(9),
            rng.choice(turn_numbers),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(90)
    ]
    rows += [
        *rows[:9],
        (-1, 0, "assistant", "long " * 200_000),
        *[(-2, 5, "user", "tied")] * 900,
    ]
    rows += [(-3, turn, roles[turn % 2], f"turn {turn}") for turn in range(600)]
    conflicting_columns = {
        name: F.lit("x")
        for name in ("length", "segment", "earlier", "count", "is_whole", "a.b")
    }
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "user", "nameless")], SCHEMA
    ).withColumns(conflicting_columns)

    conversations = {}
    for conv_id, *_, role, text in sorted(
        (c, t is None, t or 0, role or "", text or "") for c, t, role, text in rows
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    for segment_bytes in (1 << 22, 2000):
        formatted = format_conversations(turns_df, segment_bytes=segment_bytes)
        segments, audit_rows = sorted(formatted.collect()), sorted(
            audit_conversations(formatted).collect()
        )
        assert [audit_row.conv_id for audit_row in audit_rows] == list(conversations)
        for (conv_id, turns), audit_row in zip(conversations.items(), audit_rows):
            text = render(INSTRUCT, turns)[0]
            assert (
                "".join(
                    segment.text for segment in segments if segment.conv_id == conv_id
                )
                == text
            )
            assistant_text = "".join(
                text for role, text in turns if role == "assistant"
            )
            digests = [
                sha256(part.encode()).hexdigest()
                for part in ("".join(f"{r}\n{t}\n" for r, t in turns), assistant_text)
            ]
            assert audit_row[1:] == (
                len(turns),
                digests[0],
                len(assistant_text),
                digests[1],
                len(text),
            )
    assert max(len(segment.text) for segment in segments if segment.conv_id < -1) < 2100


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
