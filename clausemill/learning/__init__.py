"""Models trained on the corpus and on human labels to validate and extend the rule-based extraction."""
