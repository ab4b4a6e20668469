"""The main job: train and save a model from plays, then build the notification report from clicks."""
