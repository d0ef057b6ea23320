"""DataFrame-to-DataFrame operators over keyed logs; each works on batch frames."""
