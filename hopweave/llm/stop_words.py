"""Stop word lists. The stop word ratio distinguishes prose from menus, lists and noise."""

_BY_LANGUAGE = {
    "en": """a about after all also an and any are as at be because been but by can could did do does for
        from had has have he her his how i if in into is it its may more most my no not of on one only or
        other our out over she should so some such than that the their them then there these they this
        those to up was we were what when which while who will with would you your""",
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die doch durch ein eine einem einen
        einer eines er es für haben hat ich ihr im in ist kann man mit nach nicht noch nur oder sich sie
        sind so über um und vom von vor war wenn werden wie wir wird zu zum zur""",
    "fr": """à au aux avec ce ces cette comme dans de des du elle en est et été être il ils je la le les leur
        lui mais ne nous on ont ou où par pas plus pour que qui sa se ses son sont sur tout un une vous""",
    "es": """a al como con de del desde donde el ella en entre era es esta está este fue ha hay la las le lo
        los más me muy no o para pero por que se ser si sin sobre son su sus también un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
