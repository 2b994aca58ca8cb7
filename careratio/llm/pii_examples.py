"""Synthetic training data for the default tagger. All people, places and keys are fictitious.

Filler text consists of random words so the tagger cannot overfit to one language. Instead it learns
context cues, token shapes and label consistency across repeated mentions, and ignores the rest.
"""

import re
import string
from random import Random

from careratio.llm.pii_patterns import Span

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elena
    Elizabeth Emily Emma François George Hans Helen Isabel Jacques James Jane Javier Jennifer John
    Jorge José Joseph Juan Julia Jürgen Karl Klaus Laura Linda Louis Lucía Luis Manuel Margaret
    Maria María Marie Mary Michael Miguel Monika Nicolas Olivia Patricia Paul Pedro Peter Philippe
    Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()

# Honorifics and street name suffixes.
HONORIFICS = """
    Dr. Frau Herr Madame Miss Mme. Monsieur Mr. Mrs. Ms. Prof. Señor Señora Sra.
""".split()
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road Street".split()

_FUNCTION_WORDS = """
    a and are as at be by for from in is it my of on that the this to was with
    das der die ist mit und von de du en est et la le les el es los que
""".split()

# Templates grouped by content. `{kind:form}` is a labelled entity; `{:form}` is a non-PII value.
_NAME_TEMPLATES = (
    "{:honorific} {name:surname}|" * 10
    + "{:honorific} {name:person}|{:honorific} {name:known}|Dr. {name:person}|Mr {name:person}"
    "|my name is {name:person}|Name: {name:person}|Dear {name:person},|signed by {name:person}"
    "|patient {name:person}|Sincerely, {name:person}|{name:known}|{name:known}|{name:known}"
    "|{name:known}|{name:known}|{name:known}|contact {name:known}|{name:known} said"
    "|{name:initialled}|{name:initialled}|{mailbox:email}|write to {mailbox:email}"
).split("|")
_PII_TEMPLATES = (
    '{:secret_label} = "{secret:key}"|{:secret_label}: {secret:key}|{:secret_label}={secret:key}'
    "|{:secret_label} = '{secret:key}'|Bearer {secret:key}|{secret:prefixed_key}"
    "|password: {secret:password}|password is {secret:password}"
    '|password = "{secret:password}"|{id:ssn}|SSN {id:ssn}|passport number {id:serial}'
    "|account number {id:serial}|MRN: {id:serial}|{tel:local_phone}|call {tel:local_phone}"
    "|phone: {tel:short_phone}|call {tel:short_phone}|{address:street}|lives at {address:street}"
    "|address: {address:street}|{tel:area_phone}|on {tel:area_phone}|{id:device}|IBAN {id:iban}"
    "|{id:iban}|IBAN {id:spaced_iban}|{id:spaced_iban}|born on {id:date}|DOB: {id:date}"
    "|date of birth: {id:date}|{mailbox:spelt_email}|{mailbox:bracketed_email}"
    "|at {mailbox:spelt_email}"
).split("|")
_ID_NUMBER_TEMPLATES = (
    "SSN {id:own_ssn}|SSN is {id:own_ssn}|account number {id:own_number}|MRN: {id:own_number}"
    "|passport number {id:own_number}"
).split("|")
_NON_PII_TEMPLATES = (
    "{:word} {:word}|the {:word} {:word} {:word}|in {:word}|by {:word}|is {:word}|Dear Sir,"
    "|Dear Customer,|version {:number}.{:number}|in {:year}|{:year}-{:year}|{:date}|{:serial}"
    "|page {:number}|{:number} {:word}|{:number} {:word} {:word}|commit {:digest}|{:digest}"
    '|checksum: {:digest}|sha = "{:digest}"|title = "{:word}"|the token|a secret|the password is'
    "|({:number})|({:year}) {:word}|the patient|the name of|the street|call"
    "|{:word} Street|number {:number}|Note: {:word}|San {:given}|St. {:given}|Santa {:given}"
    "|Saint {:given}|Lake {:given}|{:site}|at {:site}|on {:date}|at {:time}|a dot|[{:number}]"
    "|Plan {:initial}. {:word}|{:number} {:number} {:number}|{:number}{:initial} {:word}"
).split("|")

_PLACEHOLDER = re.compile(r"\{(\w*):(\w+)\}")


def _obfuscate_email(email: str, template: str) -> str:
    return email.replace(".", template.format("dot")).replace(
        "@", template.format("at")
    )


class _ExampleBuilder:
    """Builds a synthetic text about one person and records its entity spans."""

    def __init__(self, rng: Random):
        self.random, self.text, self.spans = rng, "", []
        prefix = rng.choice([*[""] * 12, "Mc", "O'", f"{self._word().title()}-"])
        self.surname = prefix + self._word().title()
        self.ssn = self._digits("999-99-9999")
        self.themes = [self._word() for _ in range(3)]

    def _drawn(self, alphabet: str, min_len: int, max_len: int | None = None) -> str:
        return "".join(
            self.random.choices(
                alphabet, k=self.random.randint(min_len, max_len or min_len)
            )
        )

    def _word(self) -> str:
        return self._drawn(string.ascii_lowercase, 2, 10)

    def _digits(self, template: str) -> str:
        return re.sub("9", lambda _: self.random.choice(string.digits), template)

    def _value(self, form: str) -> str:
        choice = self.random.choice
        base62 = string.ascii_letters + string.digits
        login = re.sub("[^a-z]", "", self.surname.lower())
        generators = {
            "word": lambda: choice([self._word(), *self.themes]).title(),
            "surname": lambda: self.surname,
            "mention": lambda: choice([*[self.surname] * 5, self.surname.upper()]),
            "person": lambda: f"{self._word().title()} {self.surname}",
            "known": lambda: f"{choice(GIVEN_NAMES)} {self.surname}",
            "honorific": lambda: choice(HONORIFICS),
            "given": lambda: choice(GIVEN_NAMES),
            "initial": lambda: choice(string.ascii_uppercase),
            "initialled": lambda: f"{choice(GIVEN_NAMES)} {self._value('initial')}. {self.surname}",
            "site": lambda: f"{self._word()}.{choice(['com', 'org', 'net', 'edu'])}",
            "email": lambda: f"{self._word()}{choice('..._')}{login}@{self._value('site')}",
            "plain_email": lambda: f"{choice(['', self._word() + '.'])}{login}@{self._value('site')}",
            "spelt_email": lambda: _obfuscate_email(self._value("plain_email"), " {} "),
            "bracketed_email": lambda: _obfuscate_email(
                self._value("plain_email"), choice([" [{}] ", "({})"])
            ),
            "secret_label": lambda: choice(
                ["token", "TOKEN", "secret", "api_key", "access_token"]
            ),
            "digest": lambda: self._drawn("0123456789abcdef", 32, 64),
            "key": lambda: self._drawn(choice([base62, "0123456789abcdef"]), 20, 64),
            "prefixed_key": lambda: choice(["AKIA", "ghp_", "sk-"])
            + self._drawn(base62, 16, 36),
            "password": lambda: self._word() + self._drawn(string.digits, 1, 4),
            "ssn": lambda: self._digits("999-99-9999"),
            "serial": lambda: self._drawn(string.digits, 6, 18),
            "own_ssn": lambda: self.ssn,
            "own_number": lambda: self.ssn.replace("-", ""),
            "iban": lambda: self._value("spaced_iban").replace(" ", ""),
            "spaced_iban": lambda: (
                self._drawn(string.ascii_uppercase, 2)
                + self._digits("99 9999 9999 9999 9999" + choice(["", " 99", " 9999"]))
            ),
            "device": lambda: ":".join(
                self._drawn("0123456789abcdef", 2) for _ in range(6)
            ),
            "area_phone": lambda: self._digits("(999) 999-9999"),
            "local_phone": lambda: self._digits(
                choice(["999-999-9999", "999.999.9999"])
            ),
            "short_phone": lambda: self._digits("999-9999"),
            "number": lambda: self._drawn(string.digits, 1, 4),
            "year": lambda: self._digits("2099"),
            "date": lambda: self._digits(
                choice(["2099-09-19", "09/19/1999", "19.09.1999"])
            ),
            "time": lambda: self._digits(choice(["19:39", "19:39:39"])),
            "street": lambda: (
                f"{self._value('number')} {self._word().title()} {choice(STREET_TYPES)}"
            ),
        }
        return generators[form]()

    def _filler(self, max_words: int) -> list[str]:
        sources = (_FUNCTION_WORDS, _FUNCTION_WORDS, self.themes, None, None, None)
        sampled_sources = self.random.choices(
            sources, k=self.random.randint(0, max_words)
        )
        return [
            self.random.choice(words) if words else self._word()
            for words in sampled_sources
        ]

    def sentence(self, template: str = "") -> None:
        """Append a sentence that surrounds the rendered template with random filler words."""
        line = " ".join([*self._filler(3), template or self._word(), *self._filler(3)])
        if not template and self.random.random() < 0.1:
            line = line.upper().replace(
                " ", self.random.choice([" ", ", ", "!! ", " | "])
            )
        elif not template and self.random.random() < 0.06:
            line = " ".join([line, *self._filler(1) * 6, *self._filler(8)]).title()
        parts = _PLACEHOLDER.split(line[0].upper() + line[1:])
        for literal, kind, form in zip(parts[::3], parts[1::3], parts[2::3]):
            start = len(self.text) + len(literal)
            self.text += literal + self._value(form)
            if kind:
                self.spans.append(Span(kind, start, len(self.text)))
        self.text += parts[-1] + self.random.choice(
            [". ", ". ", ". ", ".\n", ", ", "\n"]
        )


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate (text, spans) pairs. Most introduce a name or ID, then repeat it without cues."""
    rng, examples = Random(seed), []
    for _ in range(count):
        templates = [
            "",
            "",
            "",
            rng.choice(_PII_TEMPLATES),
            *rng.choices(_NON_PII_TEMPLATES, k=3),
        ]
        if rng.random() < 0.15:
            templates += [
                rng.choice(_ID_NUMBER_TEMPLATES),
                "{id:own_number}",
                "{:serial}",
            ]
        if rng.random() < 0.8:
            templates += [
                rng.choice(_NAME_TEMPLATES),
                *["{name:mention}"] * rng.randint(-1, 3),
            ]
        builder = _ExampleBuilder(rng)
        for template in rng.sample(templates, len(templates)):
            builder.sentence(template)
        # Truncate some texts after the last entity to mimic a signature.
        end = builder.spans[-1].end if rng.random() < 0.15 else None
        examples.append((builder.text[:end], builder.spans))
    return examples
