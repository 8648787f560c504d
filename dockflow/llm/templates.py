"""A compiler for chat templates.

A template is text with three kinds of tags::

    {{ expression }}
    {% for m in messages %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}      text the model is trained to write

Expressions know strings, numbers, true, false, none, names, ``a.b``, ``+``,
``==``, ``!=``, ``in``, ``and``, ``or``, ``not``, brackets and ``value | filter``.
They can reach nothing but the fields of the data and the filters given to the
compiler: no Python attribute, call or import.

Compiling parses the template into a syntax tree, folds what is constant and
turns the rest into Python closures. They render lazily: messages may come from
an iterator, and a conversation of any length is never held as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

#: (text, whether the model is trained on it), or None where a loop turn ended.
Piece = tuple[str, bool] | None
Render = Callable[[dict, bool], Iterator[Piece]]
Value = Callable[[dict], Any]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<str>'[^']*'|"[^"]*")|(?P<num>\d+)|(?P<name>[A-Za-z_]\w*)"""
                    r"""|(?P<op>==|!=|[+|().]))""")
_CONSTANTS = {"true": True, "false": False, "none": None}
_BINARY = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "in": lambda a, b: a in b,
    "+": lambda a, b: f"{'' if a is None else a}{'' if b is None else b}",
}
#: Binary operators from the loosest to the tightest.
_LEVELS = (("or",), ("and",), ("==", "!=", "in"), ("+",))


class TemplateError(ValueError):
    """The template can't be parsed."""


class _Expression:
    """Parses one expression into a tree of ("const", value), ("name", n), ("field", tree, n),
    ("filter", tree, f), ("not", tree) and (operator, left, right)."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))
        self.tree = self.binary(0)
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")

    def take(self, *texts: str) -> str | None:
        kind, text = self.tokens[0]
        if kind in ("op", "name") and text in texts:
            self.tokens.pop(0)
            return text
        return None

    def name(self) -> str:
        kind, text = self.tokens.pop(0)
        if kind != "name":
            raise TemplateError(f"expected a name, not {text!r}")
        return text

    def binary(self, level: int) -> tuple:
        if level == len(_LEVELS):
            return self.unary()
        left = self.binary(level + 1)
        while op := self.take(*_LEVELS[level]):
            left = fold((op, left, self.binary(level + 1)))
        return left

    def unary(self) -> tuple:
        if self.take("not"):
            return fold(("not", self.unary()))
        kind, text = self.tokens.pop(0)
        if kind == "str":
            tree: tuple = ("const", text[1:-1])
        elif kind == "num":
            tree = ("const", int(text))
        elif kind == "name":
            tree = ("const", _CONSTANTS[text]) if text in _CONSTANTS else ("name", text)
        elif text == "(":
            tree = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
        else:
            raise TemplateError(f"unexpected {text or 'end'!r}")
        while op := self.take(".", "|"):
            name = self.name()
            if op == ".":
                tree = ("field", tree, name)
            elif name in self.filters:
                tree = fold(("filter", tree, self.filters[name]))
            else:
                raise TemplateError(f"no filter {name!r}")
        return tree


def fold(tree: tuple) -> tuple:
    """The constant that the tree stands for, if all it holds is constant."""
    if all(x[0] == "const" for x in tree[1:] if isinstance(x, tuple)):
        return ("const", _value(tree)({}))
    return tree


def _value(tree: tuple) -> Value:
    kind = tree[0]
    if kind == "const":
        return lambda env: tree[1]
    if kind == "name":
        return lambda env: env.get(tree[1])
    first = _value(tree[1])
    if kind == "field":
        def field(env: dict) -> Any:
            of = first(env)
            return of.get(tree[2]) if isinstance(of, dict) else None
        return field
    if kind == "filter":
        return lambda env: tree[2](first(env))
    if kind == "not":
        return lambda env: not first(env)
    second = _value(tree[2])
    if kind == "and":
        return lambda env: first(env) and second(env)
    if kind == "or":
        return lambda env: first(env) or second(env)
    return lambda env, op=_BINARY[kind]: op(first(env), second(env))


def _parse(template: str, filters: dict[str, Callable]) -> list:
    """The syntax tree: lists of ("text", s), ("print", expr), ("for", name, expr, body),
    ("if", [(expr, body), ...]) and ("generation", body)."""
    root: list = []
    open_tags: list[tuple[str, list]] = [("", root)]
    at = 0
    for m in _TAG.finditer(template):
        body = open_tags[-1][1]
        if m.start() > at:
            body.append(("text", template[at:m.start()]))
        at = m.end()
        if m[1] is not None:
            tree = _Expression(m[1], filters).tree
            body.append(("text", _text(tree[1])) if tree[0] == "const" else ("print", tree))
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for":
            name, _, source = rest.strip().partition(" in ")
            inner: list = []
            body.append(("for", name.strip(), _Expression(source, filters).tree, inner))
            open_tags.append(("for", inner))
        elif word == "if":
            inner = []
            body.append(("if", [(_Expression(rest, filters).tree, inner)]))
            open_tags.append(("if", inner))
        elif word in ("elif", "else") and open_tags[-1][0] == "if":
            open_tags.pop()
            inner = []
            test = _Expression(rest, filters).tree if word == "elif" else ("const", True)
            open_tags[-1][1][-1][1].append((test, inner))
            open_tags.append(("if", inner))
        elif word == "generation":
            inner = []
            body.append(("generation", inner))
            open_tags.append(("generation", inner))
        elif word == "end" + open_tags[-1][0] and len(open_tags) > 1:
            open_tags.pop()
        else:
            raise TemplateError(f"unexpected tag {m[2].strip()!r}")
    if len(open_tags) > 1:
        raise TemplateError(f"{open_tags[-1][0]!r} isn't closed")
    root += [("text", template[at:])] if at < len(template) else []
    return root


def _simplify(nodes: list) -> list:
    """Choose constant branches and merge texts that follow each other."""
    out: list = []
    for node in nodes:
        if node[0] == "if":
            branches = []
            for test, body in node[1]:
                if test[0] != "const":
                    branches.append((test, _simplify(body)))
                elif test[1]:
                    branches.append((test, _simplify(body)))
                    break
            constant = branches and branches[0][0][0] == "const"
            found = branches[0][1] if constant else [("if", branches)] if branches else []
        elif node[0] in ("for", "generation"):
            found = [(*node[:-1], _simplify(node[-1]))]
        else:
            found = [node]
        for x in found:
            if x[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + x[1])
            else:
                out.append(x)
    return out


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _render(nodes: list) -> Render:
    parts = [_RENDERERS[node[0]](*node[1:]) for node in nodes]

    def render(env: dict, trained: bool) -> Iterator[Piece]:
        for part in parts:
            yield from part(env, trained)
    return parts[0] if len(parts) == 1 else render


def _render_text(text: str) -> Render:
    return lambda env, trained: iter(((text, trained),))


def _render_print(tree: tuple) -> Render:
    value = _value(tree)
    return lambda env, trained: iter(((_text(value(env)), trained),))


def _render_generation(body: list) -> Render:
    inner = _render(body)
    return lambda env, trained: inner(env, True)


def _render_if(branches: list) -> Render:
    ready = [(_value(test), _render(body)) for test, body in branches]

    def render(env: dict, trained: bool) -> Iterator[Piece]:
        return next((body(env, trained) for test, body in ready if test(env)), iter(()))
    return render


def _render_for(name: str, source: tuple, body: list) -> Render:
    items, inner = _value(source), _render(body)

    def render(env: dict, trained: bool) -> Iterator[Piece]:
        for i, item in enumerate(items(env) or ()):
            yield from inner(env | {name: item, "loop": {"index": i + 1, "first": i == 0}}, trained)
            yield None
    return render


_RENDERERS = {"text": _render_text, "print": _render_print, "for": _render_for,
              "if": _render_if, "generation": _render_generation}


def compile_template(template: str, filters: dict[str, Callable[[Any], Any]] | None = None,
                     ) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function that renders messages into pieces; see :data:`Piece`."""
    render = _render(_simplify(_parse(template, filters or {})))
    return lambda messages: render({"messages": messages}, False)
