"""Models trained on the catalog: grades, scores, categories, nutrient profiles and alternatives."""
