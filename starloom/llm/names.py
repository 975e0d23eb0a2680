"""Reference data for detecting personal names and generating surrogate names."""

from typing import NamedTuple


class Script(NamedTuple):
    """A script's lowercase letters, plus its common given names and name endings by gender."""

    vowels: str
    consonants: str
    given_names: dict[str, list[str]]
    given_endings: dict[str, list[str]]
    family_endings: dict[str, list[str]]


def _by_gender(female: str, male: str) -> dict[str, list[str]]:
    return {"female": female.split(), "male": male.split()}


# Keyed by Unicode script name.
SCRIPTS = {
    "Latin": Script(
        vowels="aeiou",
        consonants="bcdfghjklmnpqrstvwxyz",
        given_names=_by_gender(
            female="Alice Amanda Anna Barbara Camille Carmen Catherine Claire Claudia Elizabeth "
            "Emily Emma Fatima Helga Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía "
            "Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah "
            "Sophie Susan Ursula",
            male="Ahmed Alejandro Andrew Antonio Carlos Charles Daniel David François George Hans "
            "Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel "
            "Mohammed Nicolas Paul Peter Philippe Pierre Rahul Richard Robert Stefan Thomas "
            "William Wolfgang",
        ),
        given_endings=_by_gender(female="a ia ina elle", male="o us an ert"),
        family_endings=_by_gender(female="son er ley ez ard", male="son er ley ez ard"),
    ),
    "Cyrillic": Script(
        vowels="аеёиоуыэюя",
        consonants="бвгджзклмнпрстфхцчшщ",
        given_names=_by_gender(
            female="Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        ),
        given_endings=_by_gender(female="а ина ия", male="ий ан ей"),
        family_endings=_by_gender(female="ова ева ина", male="ов ев ин"),
    ),
    "Greek": Script(
        vowels="αεηιουω",
        consonants="βγδζθκλμνξπρστφχψ",
        given_names=_by_gender(
            female="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
            male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        ),
        given_endings=_by_gender(female="ία ίνα ούλα", male="ίος ής άς"),
        family_endings=_by_gender(female="οπούλου άκη ίδου", male="όπουλος άκης ίδης"),
    ),
}

# Honorifics by gender, followed by gender-neutral ones.
TITLES = _by_gender(
    female="Mrs Mrs. Ms Ms. Miss Frau Madame Mme Mlle Señora Sra. Госпожа госпожа Κυρία κυρία",
    male="Mr Mr. Herr Herrn Monsieur Señor Sr. Господин господин Κύριος κύριος",
)
NEUTRAL_TITLES = ["Dr", "Dr.", "Prof."]
# Final letters that suggest a female name, used as a fallback when there is no other gender signal.
FEMALE_LAST_LETTERS = "aаяαη"
