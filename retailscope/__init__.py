"""retailscope: customer and campaign analytics for a food retailer, on Spark.

Subpackages:
  functions  column expressions and the fixed vocabularies of the data
  sources    table readers, the CSV extract parser and the publishing sinks
  operators  reusable DataFrame operators (cleaning, profiles, ranks, sessions...)
  plans      the jobs: customer pipeline, reports, campaigns, activity, models
  streaming  incremental jobs over delivery folders with restartable checkpoints
"""
