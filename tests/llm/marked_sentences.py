"""Handwritten sentences with person names annotated in brackets. All people are fictional."""

import re

ANNOTATED_SENTENCES = """
The suspect, [Tobias Brandt], was arrested on Monday.
Interview with [Kevin Murphy] by [Rachel Green].
Contact Sales for a quote. Customer Service is open.
[Ingrid Halvorsen] said the bridge would reopen before winter.
"We were lucky," recalled [Marcus Oyelaran], who had run the bakery for years.
The novel was translated by [Noor Haddad] and published in Lisbon.
Last spring my neighbour [Colin Fairweather] planted a row of pear trees.
Police questioned [Dmitri Volkonsky] for several hours.
The prize went to [Beatriz Salgado] for a study of river mussels.
Judge [Helen Okafor] adjourned the hearing until noon.
Please forward the invoice to [Gareth Pryce] before Friday.
[Sunita Raman] and [Owen Tierney] will share the night shift.
A goal from [Felix Amundsen] settled the match.
The clinic hired [Naomi Feldstein] in the autumn, and [Feldstein] now runs the ward.
Dear [Wendell], your parcel has left our warehouse.
Mrs. [Abernathy] keeps bees behind the chapel.
According to [Leopold Strand], the harvest was the best in a decade.
I had lunch with [Camille Duforet] near the harbour.
[Theo Lindqvist], a teacher from Malmö, found the coin.
Our accountant, [Rosalind Achebe], is away this week.
The train from San Sebastian arrives in Buenos Aires Square at nine.
Open Visual Studio and choose Build Solution from the menu.
The World Health Organization published new guidance on Tuesday.
Human Resources said the policy would not change.
This program is distributed under the General Public License.
Dear Customer, your order has shipped.
The file name is required. The author field is optional.
They hiked through the Rocky Mountains and camped by Lake Louise.
Hello World is the first program that most people write.
Northern Rail warned of delays after the storm.
Our meeting with Product Marketing moved to Thursday.
Patient Records is on the second floor, next to Main Reception.
Black Friday brought long queues to Covent Garden.
The report was written by Oxford Economics.
Terms And Conditions Apply To Every Purchase.
""".strip().splitlines()


def parse_examples():
    """Yield each sentence with its brackets removed, along with its name spans."""
    for line in ANNOTATED_SENTENCES:
        matches = enumerate(re.finditer(r"\[.*?\]", line))
        spans = [
            ("name", match.start() - 2 * i, match.end() - 2 * i - 2)
            for i, match in matches
        ]
        yield re.sub(r"[][]", "", line), spans
