"""Learn the weights of the similarity score components from editor-labelled pairs."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.scores import COMPONENT_WEIGHTS
from filmloom.learning.splits import TRAIN, assign_split
from filmloom.sources.outputs import Output, read_table, write_table
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import literal_table

_INTERCEPT = "intercept"
# Light regularisation keeps the coefficients finite when the classes are perfectly separable.
_REGULARIZATION = 1e-4
# Round for reproducibility: further digits depend on task completion order.
_COEFFICIENT_DECIMALS = 6


@dataclass(frozen=True)
class VerdictModel:
    """Logistic regression on the four similarity components. Has no coefficients if untrained."""

    coefficients: dict[str, float]

    @classmethod
    def fit(cls, labelled_pairs: DataFrame) -> "VerdictModel":
        """Fit the model on scored pairs, using ``judged_similar`` as the label."""
        if labelled_pairs.isEmpty():
            return cls({})
        training_df = labelled_pairs.select(
            array_to_vector(F.array(*COMPONENT_WEIGHTS)).alias("features"),
            F.col("judged_similar").cast("double").alias("label"),
        )
        model = LogisticRegression(family="binomial", regParam=_REGULARIZATION).fit(
            training_df
        )
        coefficients = zip(
            [_INTERCEPT, *COMPONENT_WEIGHTS], [model.intercept, *model.coefficients]
        )
        return cls(
            {
                name: round(float(value), _COEFFICIENT_DECIMALS)
                for name, value in coefficients
            }
        )

    @classmethod
    def load(cls, output: Output) -> "VerdictModel":
        """Load the model most recently saved to ``output``."""
        return cls(dict(read_table(output).take(len(COMPONENT_WEIGHTS) + 1)))

    def save(self, output: Output) -> None:
        """Write the coefficients to ``output`` as a table."""
        rows = self.coefficients.items()
        write_table(
            literal_table(output.spark, rows, "name string, coefficient double"), output
        )

    def probability(self) -> Column:
        """Return the predicted probability that a scored pair is labelled similar.

        Falls back to the fixed-weight ``similarity_score`` if the model is untrained.
        """
        if not self.coefficients:
            return F.col("similarity_score")
        terms = (F.col(name) * self.coefficients[name] for name in COMPONENT_WEIGHTS)
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.coefficients[_INTERCEPT]))))


def learn_pair_similarity(scored_pairs: DataFrame, output: Output) -> DataFrame:
    """Fit a model on the training split, save it, and score the pairs.

    Adds ``split`` and ``probability``. Pairs with a null ``similarity_score`` are dropped.
    """
    split = assign_split(
        F.col("pair_id"), F.col("judged_similar"), unlabelled="unlabelled"
    )
    pairs = materialize(scored_pairs.withColumn("split", split)).dropna(
        subset="similarity_score"
    )
    model = VerdictModel.fit(pairs.filter(F.col("split") == TRAIN))
    model.save(output)
    return pairs.withColumn("probability", model.probability())
