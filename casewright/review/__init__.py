"""The review store: model-generated case analyses (artifacts), reviewer decisions, and the labelled dataset."""
