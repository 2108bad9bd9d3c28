"""Rule-based detection of person names using word shape and context.

A name is detected from a title, a common given name, or a full name next to a context cue such as "said".
All mentions of a detected name are then matched, including standalone, uppercase and inflected forms.
"""

from collections.abc import Iterator

import regex

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "Alice Amanda Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Hannah Isabel "
    "Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nancy "
    "Nathalie Olivia Patricia Petra Priya Sabine Sandra Sarah Sofia Sophie Susan",
    (
        "LATIN",
        "male",
    ): "Ahmed Alexander Andrew Antonio Carlos Charles Christopher Daniel David François George Hans "
    "Jacques James Javier Jean John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Mohammed "
    "Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William",
    (
        "CYRILLIC",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("GREEK", "female"): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    (
        "GREEK",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία السيدة",
    "male": "Mr Sir Herr Monsieur Señor Sr Господин Κύριος السيد",
    "unknown": "Dr Prof Доктор الدكتور",
}
# Titles that follow a name in Han characters.
HAN_TITLES = "先生 女士 小姐 教授 博士 さん".split()

# Lowercase surname particles, which are left unchanged.
PARTICLES = "al bin da de del della den der di du el ibn la le ter van von".split()
# Context cues that typically appear immediately before or after a person's name.
LEADING_CUES = "according to|asked|contact|dear|interviewed|married|met|name is|named|said|says|thanked|told|wrote"
TRAILING_CUES = (
    "asked|died|married|met|replied|said|says|spoke|thanked|told|was born|wrote"
)
# Capitalized words excluded from person names: sentence starters, and organization and place designators.
SENTENCE_STARTERS = (
    "A After An And As At But Contact Dear He Her His I If In It Later My On Our She That The Their Then They This "
    "Today We When Yesterday You Your"
).split()
ORGANIZATION_AND_PLACE_WORDS = (
    "Agency Avenue Bank City College Committee Company Corporation Council Court Foundation Government Group House "
    "Inc Institute License Ministry News Office Party Press River Road School States Street Times University"
).split()
# Russian case endings, and the final letters they replace when a name is inflected.
CASE_ENDINGS = "а я у ю е и ы ом ем ым ой ей".split()
INFLECTED_FINAL_LETTERS = "аяйь"

NAME_GROUP = {
    name.lower(): group
    for group, names in GIVEN_NAMES.items()
    for name in names.split()
}
_TITLE_GENDER = {
    title.lower(): gender
    for gender, titles in TITLES.items()
    for title in titles.split()
}


def _case_variants_pattern(lexicon: dict) -> str:
    return "|".join(
        variant
        for word in " ".join(lexicon.values()).split()
        for variant in (word, word.upper())
    )


_GIVEN = _case_variants_pattern(GIVEN_NAMES)
_TITLE = _case_variants_pattern(TITLES)
_HAN_TITLE = "|".join(HAN_TITLES)
_CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}\p{L}{1,30}(?:-\p{Lu}\p{L}{1,30})?\b"
_NAME = rf"(?!(?i:{'|'.join(SENTENCE_STARTERS + ORGANIZATION_AND_PLACE_WORDS)}|{_TITLE})\b){_CAPITALISED}"
_SURNAME = (
    rf"(?:\p{{Lu}}\. ){{0,2}}(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}(?P<surname>{_NAME})"
)
_FULL_NAME = rf"(?:(?P<given>{_NAME}) ){{1,2}}{_SURNAME}"
_ARABIC_NAME = r"(?:عبد )?\p{Arabic}{3,30}\b"
_NAME_CONTEXT_PATTERN = "|".join(
    [
        rf"\b(?:(?P<title>{_TITLE})\.? ){{1,3}}(?:(?P<given>{_NAME}) ){{0,2}}{_SURNAME}",
        rf"\b(?P<title>{_TITLE}) (?P<given>{_ARABIC_NAME})(?: (?P<surname>{_ARABIC_NAME}))?",
        rf"(?P<surname>\p{{Han}}{{1,3}})(?={_HAN_TITLE})",
        rf"\b(?=(?:{_GIVEN}) ){_FULL_NAME}",
        rf"\b(?=\p{{Lu}})(?<=\b(?i:{LEADING_CUES}) ){_FULL_NAME}(?! \p{{Lu}})",
        rf"\b(?=\p{{Lu}})(?<!\b[Tt]he ){_FULL_NAME}(?= (?:{TRAILING_CUES})\b)",
    ]
)

# Cheap prefilter that matches every text containing a detectable name.
NAME_PREFILTER_PATTERN = rf"(?:{_TITLE})\.? [^a-z]|{_HAN_TITLE}|\p{{Lu}}\p{{L}}+ (?:(?:{'|'.join(PARTICLES)}) ){{0,2}}\p{{Lu}}"


def _detect_names(text: str) -> dict[str, str]:
    """Return a mapping from each detected name, lowercased, to its entity type."""
    entity_types = {}
    for match in regex.finditer(_NAME_CONTEXT_PATTERN, text):
        genders = (
            _TITLE_GENDER.get(title.lower(), "unknown")
            for title in match.captures("title")
        )
        gender = min(genders, default="unknown")
        for name in map(str.lower, match.captures("given")):
            in_lexicon = name in NAME_GROUP and gender in (
                "unknown",
                NAME_GROUP[name][1],
            )
            if gender != "unknown" or name not in entity_types:
                entity_types[name] = "given_name" if in_lexicon else f"{gender}_name"
        if match["surname"]:
            surname = match["surname"].lower()
            entity_types.setdefault(
                surname, "given_name" if surname in NAME_GROUP else "surname"
            )
            if match.captures("given") == [match["surname"]]:
                del entity_types[surname]
    return entity_types


def find_name_mentions(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, entity type, lowercase lemma) for every mention of a name detected in the text.

    Entity types are 'surname', 'given_name' for names in `GIVEN_NAMES`, and 'female_name', 'male_name' or
    'unknown_name' for other given names. Mentions that start a place or organization name, as in
    'White House', are skipped.
    """
    if not (entity_types := _detect_names(text)):
        return
    cyrillic_names = filter(regex.compile(r"\p{Cyrillic}").match, entity_types)
    lemmas = {
        stem_name(name) + ending: name
        for name in cyrillic_names
        for ending in CASE_ENDINGS
    }
    lemmas |= {name: name for name in entity_types}
    caseless_names = sorted(
        (name for name in entity_types if name == name.upper()), key=len, reverse=True
    )
    caseless_patterns = (
        name if regex.match(r"\p{Han}", name) else rf"\b{name}\b"
        for name in caseless_names
    )
    for match in regex.finditer(
        "|".join([rf"\b{_CAPITALISED}(?= (\w+)|)", *caseless_patterns]), text
    ):
        if (lemma := lemmas.get(match[0].lower())) and match[
            1
        ] not in ORGANIZATION_AND_PLACE_WORDS:
            yield *match.span(), entity_types[lemma], lemma


def stem_name(name: str) -> str:
    """Return the stem shared by all inflected forms of a name."""
    return name[:-1] if name[-1] in INFLECTED_FINAL_LETTERS else name
