"""A vocabulary of words used in code identifiers, independent of the corpus language."""

import re
from importlib import import_module

# Standard library modules that are available on every platform and cover a wide range of topics.
_MODULES = """
    argparse ast asyncio builtins calendar codecs collections concurrent.futures configparser
    contextlib csv datetime decimal difflib email.message functools gettext html.parser http
    http.client http.cookiejar importlib.metadata inspect io ipaddress itertools json logging
    logging.handlers mailbox math operator pathlib pickle random shutil smtplib statistics
    subprocess tarfile tempfile textwrap threading tokenize traceback typing unittest
    urllib.request xml.dom.minidom xml.sax zipfile
""".split()

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])")


def build_code_vocabulary() -> list[str]:
    """Return the distinct lowercased words in the public names of `_MODULES` and their classes."""
    names = set()
    for module in map(import_module, _MODULES):
        classes = [value for value in vars(module).values() if isinstance(value, type)]
        names.update(*map(dir, [module, *classes]))
    public_names = (name for name in names if not name.startswith("_"))
    return sorted(
        {word.lower() for name in public_names for word in _WORD_PATTERN.findall(name)}
    )
