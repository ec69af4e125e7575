"""Short texts, written for training, whose look-alikes of personal data are labelled.

Every kind has values that are personal data in a loose format, values that only look like
it, and contexts for both. All values are made up or reserved for examples.
Every third value and every third context are held out: a held-out text shares neither with
any text that is learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

_NEUTRAL = ("{}", "It was {} all along.", "We found {} on the last page", "Then came {}, as agreed.", "Note: {}")
_OTHER = ("Order {} was shipped.", "See invoice {} for details", "The part {} is sold out.", "serial {}", "Item {}, two pieces", "ISBN {}", "batch {} of May", "version {}")
_GLUED = ("x={}", "#{}", "/{}/", "id-{}")

#: Contexts that speak for each kind.
_CUED = {
    "email": ("Write to {} for more.", "My mail is {}.", "Contact: {}"),
    "ip": ("The server {} is down.", "host {} answered", "from IP address {}"),
    "card": ("I paid with card {}.", "Visa {}", "credit card: {}"),
    "phone": ("Call {} after six.", "Phone: {}", "my mobile is {}.", "Tel. {}", "fax {}"),
}
_REAL = {
    "email": ("ann.lee [at] example.org", "ben(at)example.com", "info [at] mail.example.net", "c_d [at] example.co.uk", "eva99(at)shop.example.org", "jo [at] a.org", "al(at)b.net", "x1 [at] ab.de", "office [at] town.example.org"),
    "ip": ("192[.]0[.]2[.]17", "198[.]51[.]100[.]4", "203[.]0[.]113[.]250", "192[.]0[.]2[.]255", "198.51.100[.]77", "203[.]0[.]113[.]8"),
    "card": ("4111.1111.1111.1111", "5500.0000.0000.0004", "4012.8888.8888.1881", "6011.0000.0000.0004", "5105.1051.0510.5100", "4000.0566.5566.5556"),
    "phone": ("(555) 555-0142", "212-555-0187", "1-800-555-0199", "0049 30 555 0123", "(020) 555 0111", "415.555.0133", "(312)555-0175", "808 555 0120", "(617) 555-0164"),
}
_ALIKE = {
    "email": ("meet [at] noon", "sold(at)market", "root@localhost", "me@home", "look [at] this", "5@10each", "everybody (at) lunchtime", "administrator@localhost", "mr.smith [at] headquarters"),
    "ip": ("1,2,3,4", "300.1.2.3", "10,20,30,40", "999[.]1[.]1[.]1", "192[.]0[.]2[.]256", "203[.]0[.]113[.]999", "198[.]51[.]300[.]4", "192[.]0[.]2[.]700", "12.400.7.1"),
    "card": ("4111.1111.1111.1112", "1234 5678 9012 3456", "5500.0000.0000.0005", "2024-0101-2024-0202", "1000 2000 3000 4000"),
    "phone": ("120 000 1500", "10 000 2500", "450.000.1200", "331 482 1998", "760-000-0000", "25 310 2016", "118 204 2007", "000-000-0000", "640 000 3100"),
}


def labelled_texts() -> Iterator[tuple[str, str, bool, bool]]:
    """Kind, text, whether what looks like that kind in the text is personal data, and whether the text is held out."""
    for kind, cued in _CUED.items():
        yield from _placed(kind, _REAL[kind], (*_NEUTRAL, *cued), True)
        yield from _placed(kind, _ALIKE[kind], (*_NEUTRAL, *cued, *_OTHER), False)
        if kind == "phone":
            yield from _placed(kind, _REAL[kind], (*_OTHER, *_GLUED), False)


def _placed(kind: str, values: tuple[str, ...], contexts: tuple[str, ...], real: bool) -> Iterator[tuple[str, str, bool, bool]]:
    for i, value in enumerate(values):
        for j, context in enumerate(contexts):
            if (i % 3 == 2) == (j % 3 == 2):
                yield kind, context.format(value), real, i % 3 == 2
