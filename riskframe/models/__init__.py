"""Default models: closed-form grade logit, naive Bayes, MLlib logits and forests."""
