"""Tests for the chat template language. All conversations are synthetic."""

import pickle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemill.llm.chat import template as compiler
from lakemill.llm.chat.marked_turns import build_chatml_template, parse_turns
from lakemill.llm.chat.syntax import (
    Constant,
    Output,
    TemplateError,
    Variable,
    unescape_markers,
)
from lakemill.llm.chat.template import Template

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Hello 😀"},
]
RENDER_CASES = {
    "a {# note #}b {#- note -#} c": "a bc",
    "a \n {{- 'b' -}} \n c {{ '}}' }} { }": "abc }} { }",
    "{{ 1 + 7 // 2 - 7 % 4 }} {{ -(1 + 2) }} {{ 'n' ~ 1 + 1 }}": "1 -3 n2",
    "{{ none or 'x' }}{{ 0 and 'y' }}{{ not 1 == 2 }}{{ 'z' if false }}": "x0True",
    "{{ missing or messages[0].role }} {{ messages and 'some' }} {{ missing.deeper[3] }}": "user some ",
    "{{ 'a' in ['a', 'b'] }} {{ 'role' not in messages[-1] }}": "True False",
    "{{ '<' + messages[0].content | trim | upper + '>' }}{{ messages[1:] | length }}": "<HI>1",
    "{{ messages | last | tojson }}": '{"role": "assistant", "content": "Hello 😀"}',
    "{% for m in messages %}{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}{% endfor %}": "1/2,2/2",
    "{% for n in [1, 2, 3] %}{% if n == 1 %}a{% elif n == 2 %}b{% else %}c{% endif %}{% endfor %}": "abc",
    "{% set x = 1 %}{% if messages %}{% set x = 2 %}{% endif %}{{ x }}": "2",
    "{% set x = 1 %}{% if not messages %}{% set x = true %}{% endif %}{{ x }}": "1",
    "{% set x = 1 %}{% for m in messages %}{{ x }}{% set x = 5 %}{{ x }}{% endfor %}{{ x }}": "15151",
    "{% set m = 'outer' %}{% for m in 'ab' %}{{ m }}{% endfor %}{{ m }}": "abouter",
    "{% if not messages %}{{ 1 // 0 }}{{ 'no turns' | fail }}{% endif %}fine": "fine",
}
RESOURCE_EXHAUSTION_TEMPLATES = {
    "doubled text": "{% set x = 'ab' %}" + "{% set x = x ~ x %}" * 60,
    "doubled input": "{% set x = messages %}" + "{% set x = x + x %}" * 60,
    "nested lists": "{% set x = '"
    + "a" * 1000
    + "' %}"
    + "{% set x = [x, x] %}" * 60
    + "{{ x }}",
    "repeated escapes": "{{ messages" + " | tojson" * 60 + " }}",
    "squared by replace": "{% set x = 'aa' %}"
    + "{% set x = x | replace('a', x) %}" * 9,
    "squared by join": "{% set x = 'aa' %}" + "{% set x = x | join(x) %}" * 9,
    "nested loops": "{% for a in '0123456789' %}" * 20 + "{% endfor %}" * 20,
    "deep brackets": "{{ " + "(" * 5000 + "1" + ")" * 5000 + " }}",
    "deep value": "{% set x = messages %}" + "{% set x = [x] %}" * 5000,
}
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(["<", "|", "\\", "\n", "n", "<|im_end|>", "<|im_start|>", "é"])
).map("".join)


@pytest.mark.parametrize("source", RENDER_CASES)
def test_renders_same_output_with_and_without_constant_folding(source, monkeypatch):
    assert Template(source).render(MESSAGES).text == RENDER_CASES[source]
    monkeypatch.setattr(compiler, "fold", lambda tree, constants: tree)
    assert Template(source).render(MESSAGES).text == RENDER_CASES[source]


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ start ~ 1 + 1 }}{% if verbose %}{{ messages }}{% else %}!{% endif %}{{ name ~ end | upper }}."
    tree = Template(source, start="<", end="x", verbose=False).tree
    assert tree == (
        Output(Constant("<2!")),
        Output(Variable("name")),
        Output(Constant("X.")),
    )


def test_generation_spans_use_code_point_offsets_and_merge_nested_blocks():
    source = "😀(a(b))-(c)".replace("(", "{% generation %}").replace(
        ")", "{% endgeneration %}"
    )
    assert Template(source).render([]) == ("😀ab-c", [(1, 3), (4, 5)])


@pytest.mark.parametrize(
    "source",
    [
        "{{ 1",
        "{{ }}",
        "{# open",
        "{% if x %}",
        "{% endif %}",
        "{{ x | eval }}",
        "{% include 'a' %}",
        "{{ open('a') }}",
    ],
)
def test_malformed_templates_and_function_calls_raise_with_line_number(source):
    with pytest.raises(TemplateError, match="Line 2"):
        Template(f"first line\n{source}")


def test_sandbox_blocks_python_attributes_and_string_formatting():
    assert (
        Template("{{ messages.__class__ }}{{ ''.format }}{{ messages[0].items }}")
        .render(MESSAGES)
        .text
        == ""
    )
    for source in ("{{ '%999999999d' % 1 }}", "{{ 'roles must alternate' | fail }}"):
        with pytest.raises(TemplateError):
            Template(source).render(MESSAGES)


@pytest.mark.parametrize("name", RESOURCE_EXHAUSTION_TEMPLATES)
def test_rejects_templates_that_exceed_resource_limits(name):
    with pytest.raises(TemplateError):
        Template(RESOURCE_EXHAUSTION_TEMPLATES[name]).render(MESSAGES)


def test_resource_limits_scale_with_conversation_size():
    content = "long " * 8_000_000
    text, ((start, end),) = build_chatml_template().render(
        [{"role": "assistant", "content": content}]
    )
    assert text[start:end] == content
    assert (
        len(
            build_chatml_template()
            .render([{"role": "assistant", "content": ""}] * 200_000)
            .loss_spans
        )
        == 200_000
    )


def test_pickle_round_trip_preserves_template_constants():
    template = build_chatml_template(learn_to_stop=True)
    assert pickle.loads(pickle.dumps(template)).render(MESSAGES) == template.render(
        MESSAGES
    )


def test_chatml_supports_end_marker_in_loss_span_and_generation_prompt():
    text, ((start, end),) = build_chatml_template(
        learn_to_stop=True, add_generation_prompt=True
    ).render(MESSAGES)
    assert (
        text
        == "<|im_start|>user\n Hi <|im_end|>\n<|im_start|>assistant\nHello 😀<|im_end|>\n<|im_start|>assistant\n"
    )
    assert text[start:end] == "Hello 😀<|im_end|>"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        max_size=4,
    )
)
def test_role_and_content_cannot_inject_turns(turns):
    text, spans = build_chatml_template().render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert parse_turns(text) == turns and text.count("<|") == 2 * len(turns)
    loss_texts = [unescape_markers(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]
