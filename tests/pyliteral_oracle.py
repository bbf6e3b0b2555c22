"""Brute-force decoder for Python-literal dict text, used to check the Spark one."""

import ast


class _Nan(ast.NodeTransformer):
    def visit_Name(self, node):
        if node.id == "nan":
            return ast.copy_location(ast.Constant(float("nan")), node)
        return node


def literal_dict(text):
    """The dict the text spells (bare nan allowed), or None when it is not one."""
    if text is None:
        return None
    try:
        tree = _Nan().visit(ast.parse(text, mode="eval"))
        value = ast.literal_eval(tree.body)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    return value if isinstance(value, dict) else None
