"""Column headers and cell values of the exam system's Dutch-language CSV export."""

# Headers of the attempt-level columns, keyed by their column name in our tables.
ATTEMPT_HEADERS = {
    "candidate_id": "Referentie",
    "first_name": "Voornaam",
    "last_name": "Achternaam",
    "gender": "Geslacht",
    "keycode": "Sleutelcode",
    "points": "Daadwerkelijke markering",
    "max_points": "Totaalscore",
    "outcome": "Cijfer",
    "form": "Toetsformulier",
    "test_name": "Toets",
    "centre": "Centrum",
    "subject": "Onderwerp",
}

# Fields that describe an item. Their headers have the format "FIELD [item id]".
ITEM_FIELDS = {
    "item_name": "Naam",
    "max_points": "Totaalscore",
    "answer_key": "Sleutel",
    "item_type": "Itemtype",
    "score_type": "Scoretype",
    "learning_goal": "LO",
    "unit": "Unit",
    "keywords": "Trefwoorden",
}
OPTIONAL_ITEM_FIELDS = ("learning_goal", "unit", "keywords")

# Fields that hold an attempt's response to an item. Their headers have the same format.
RESPONSE_FIELDS = {
    "points": "Daadwerkelijke markering",
    "response": "Reactie",
    "display_time": "Weergavetijd",
    "presented_order": "Gepresenteerde volgorde",
    "marked": "Nagekeken",
}

# Cell values with a special meaning.
MARKED_FLAG = "Ja"
INVALID_OUTCOME = "Ongeldig"
PASS_OUTCOME = "Pass"
FAIL_OUTCOME = "Fail"
CHOICE_ITEM_TYPES = ("Meerkeuzevraag", "Meerdere antwoorden", "Eender/of")
ESSAY_ITEM_TYPE = "Essay"
CHOICE_SEPARATOR = "| "
