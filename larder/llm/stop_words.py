"""Stop words, which are frequent in prose but rare in menus, captions and lists."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliaries by language.
_STOP_WORDS_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dem den der des die ein eine einen er es für hat
        ich im in ist mit nach nicht oder sich sie sind um und von war wie wir wird zu""",
    "en": """a after all an and are as at be been but by can each for from had has have he her his
        how i if in is it its not of on or she so that the their then there they this to was we
        were what when which who will with would you""",
    "es": """a al como con de del el en es esta este ha la las le lo los más no o para pero por que
        se sin su sus un una y""",
    "fr": """à au aux avec ce dans de des du elle en est et il la le les mais ne nous on ou par pas
        plus pour que qui se son sont sur un une vous""",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
