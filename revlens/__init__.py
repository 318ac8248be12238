"""revlens: review analytics on Spark.

Joins rated reviews to the businesses they describe, makes repeatable
training splits, finds the words and phrases that separate good reviews from
bad ones, trains and explains a term-presence sentiment classifier, and ranks
what each restaurant is praised and blamed for.

Every job is a chain of DataFrame transforms planned by Catalyst; per-review
text work stays inside array expressions so it never needs a shuffle.
"""

__version__ = "0.1.0"
