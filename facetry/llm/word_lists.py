"""Small lowercase gazetteers."""

# Given names that are common in English, French, German and Spanish texts.
GIVEN_NAMES = """
    adam ahmed alice amanda ana andrea andrew anna anne antonio barbara ben bob carlos carmen carol
    charles chloe claire daniel david diego elena elizabeth emily emma eric fatima francisco george
    hannah hans helen isabel jack james jane javier jean jennifer jessica john jose joseph juan
    julia karen klaus laura linda lisa lucas luis manuel maria marie martin mary matthew michael
    mohammed nancy natalia noah oliver olivia pablo patricia paul peter pierre priya richard robert
    sam sarah sofia sophie stefan susan thomas tom ursula wei william
""".split()

# English words that often start a sentence or a letter, so are capitalised without being names.
SENTENCE_OPENERS = """
    after all an and answer are as at before but by calculate call contact dear did do does each
    every find for from given he hello her hi his how if in is it its let mr mrs ms my no of on our
    question she so suppose that the their then there these they this to we what when where which
    while who why with you your
""".split()

# Words that mark a capitalised phrase as an institution, a place or a document.
NON_PERSON_WORDS = """
    agency avenue bank city college commons company corporation county department foundation
    general inc institute international license licence ltd ministry museum public republic road
    school states street university
""".split()

# English number words. "One" is excluded because it is usually a pronoun.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and proportion, in the singular.
UNITS = """
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches
    foot feet ft yard mile mph mg kg gram kilogram ton tonne ounce oz pound lb ml liter litre gallon
    pint cup second minute hour day week month year cent dollar euro yen rupee peso percent degree
""".split()

# Street name suffixes.
STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd square street st".split()
)

# Common top-level domains in email addresses.
MAIL_DOMAINS = "com org net edu gov io de fr es uk it nl ca au in jp cn br".split()

# Calling codes of some large countries.
CALLING_CODES = "1 7 31 33 34 39 41 44 49 52 55 61 81 86 91".split()

# Card number prefixes of the major payment networks.
CARD_PREFIXES = "4 22 23 24 25 26 27 35 51 52 53 54 55 6011 62 65".split()

# Common IBAN country codes.
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it nl no pl pt se".split()

# API key and access token prefixes of widely used services.
KEY_PREFIXES = "aiza akia ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
