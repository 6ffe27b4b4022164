"""Given names that mark a person in English, German, French and Spanish text.

Names that are also everyday words (May, Will, Rose) are left out; those of places stay.
"""

FEMALE = """
Abigail Adela Adele Adriana Agatha Agnes Agnès Aisha Alba Alejandra Alessia Alexandra Alexia Alice Alicia Alina Aline Alison Amalia Amanda
Amber Amelia Amélie Amina Amy Ana Anaïs Andrea Angela Ángela Angelika Angelina Anita Anja Anke Ann Anna Annabelle Anne Annegret Anneliese
Annette Annika Antje Antonia Ariane Ariana Arlette Ashley Astrid Aurélie Aurora Ava Barbara Bárbara Beate Beatrice Béatrice Beatriz Begoña
Belén Bernadette Bertha Beth Bettina Betty Beverly Bianca Birgit Blanca Brenda Brigitte Britta Brittany Camila Camille Candice Carina Carla
Carmen Carol Carolina Caroline Carolyn Catalina Catherine Cathy Cécile Cecilia Céline Chantal Charlotte Chelsea Cheryl Chiara Chloe Chloé
Christa Christelle Christiane Christina Christine Cindy Claire Clara Clarisse Claudia Clémence Colette Concepción Connie Consuelo Corinna
Corinne Cornelia Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Delphine Denise Diana Diane Dolores Dominique Donna Dora Doris Dorothea
Dorothy Edith Elaine Elena Eleanor Élise Elisa Elisabeth Élisabeth Elizabeth Elke Ella Ellen Éloïse Elsa Elvira Emilia Émilie Emily Emma
Emmanuelle Erika Erica Esmeralda Esperanza Esther Estelle Eugenia Eva Evelyn Fabienne Fatima Fátima Fernanda Florence Frances Francesca Françoise
Franziska Frieda Friederike Gabriela Gabriele Gabrielle Geneviève Georgia Geraldine Gerda Gertrud Ghislaine Gisela Gladys Gloria Greta Gudrun
Guadalupe Hannah Hanna Hannelore Heather Hedwig Heidi Heike Helen Helena Helene Hélène Helga Henrietta Hilda Hildegard Ida Ilse Imke Inès Inés
Ines Inga Inge Ingeborg Ingrid Irene Irène Irina Iris Irma Isabel Isabella Isabelle Ivonne Jacqueline Jana Jane Janet Janice Janine Jasmin
Jasmine Jean Jeanne Jeannette Jenna Jennifer Jenny Jessica Jill Joan Joanna Johanna Josefa Josefina Joséphine Josephine Joyce Juana Judith Judy
Julia Juliana Julie Juliette Jutta Karen Karin Karina Karla Karolina Katarina Katharina Katherine Kathleen Kathryn Kathy Katja Katrin Kayla Kelly
Kerstin Kimberly Kirsten Klara Kristin Kristina Lara Larissa Laura Lauren Laurence Laurie Lea Léa Leah Lena Leonie Leonor Leticia Lidia Lieselotte
Lilian Liliana Lillian Lina Linda Lisa Lola Lorena Lorraine Louise Lourdes Lucia Lucía Lucie Lucy Luisa Luise Luz Lydia Lynn Madeleine Madison
Magdalena Magali Maite Manon Manuela Marcela Margaret Margarita Margarethe Margot Marguerite María Maria Mariana Marianne Marie Marina Marion
Marisol Marlene Marta Martha Martina Martine Mary Maryse Mathilde Maureen Mechthild Megan Melanie Mélanie Melissa Mercedes Mia Michaela Michelle
Michèle Mila Mildred Mireille Miriam Mona Monica Mónica Monika Monique Montserrat Muriel Nadia Nadine Nancy Naomi Natalia Natalie Nathalie Nicole
Nina Noelia Noémie Nora Norma Nuria Océane Odette Olga Olivia Pamela Paola Patricia Paula Pauline Petra Phyllis Pilar Priscilla Rachel Ramona
Raquel Rebecca Rebekka Regina Regine Renata Renate Renée Ricarda Rita Roberta Rocío Romane Rosa Rosalie Rosario Rosemarie Rosemary Roswitha Ruth
Sabine Sabrina Samantha Sandra Sara Sarah Saskia Scarlett Shannon Sharon Sheila Shirley Sibylle Sigrid Silke Silvia Simone Sofia Sofía Solange
Sonia Sonja Sophia Sophie Stacy Stefanie Stéphanie Stephanie Susan Susana Susanne Suzanne Svenja Sylvia Sylvie Tamara Tanja Tara Tatjana Teresa
Theresa Thérèse Tiffany Tina Tracy Ulrike Ursula Uta Ute Valentina Valeria Valérie Valerie Vanessa Vera Verena Verónica Veronica Véronique
Victoria Viktoria Viola Virginia Virginie Viviane Waltraud Wendy Wilhelmine Ximena Yasmin Yolanda Yvette Yvonne Zoe Zoé
""".split()

MALE = """
Aaron Abdul Abel Abraham Adam Adolfo Adrian Adrián Adrien Ahmed Alain Alan Albert Alberto Albrecht Alejandro Alex Alexander Alexandre Alexis
Alfonso Alfred Alfredo Ali Álvaro Alvin Andreas Andrés André Andre Andrew Ángel Anthony Antoine Anton Antonio Armando Armin Arnaud Arnold Arthur
Arturo Axel Baptiste Bastian Bastien Benedikt Benjamin Benoît Bernard Bernardo Bernd Bernhard Bertrand Björn Bobby Boris Brandon Brian Bruce
Bruno Bryan Burkhard Carl Carlos Carsten Cédric César Charles Christian Christoph Christophe Christopher Claude Claus Clément Clemens Colin
Craig Cristian Curtis Cyril Damien Daniel Danny Darren David Dennis Denis Derek Detlef Didier Diego Dieter Dietmar Dietrich Dirk Domingo
Dominik Donald Douglas Dylan Eberhard Eckhard Edgar Edmund Eduardo Edward Edwin Egon Elias Emil Emilio Emmanuel Enrique Eric Éric Erich Erik
Ernesto Ernst Erwin Esteban Ethan Étienne Eugene Eugen Evan Fabian Fabien Fabrice Federico Felipe Felix Félix Ferdinand Fernando Florian Francis
Francisco Franck François Frank Franz Fred Frédéric Frederick Friedrich Fritz Gabriel Gary Gaspard Georg George Georges Gerald Gérald Gerardo
Gerard Gérard Gerd Gerhard Germán Gilbert Gilles Gonzalo Gordon Gregor Gregory Grégory Guido Guillaume Guillermo Gunther Günter Günther Gustav
Gustavo Guy Hans Harald Harold Harry Hartmut Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henry Herbert Hermann Hervé Holger Horst Howard
Hubert Hugo Ian Ignacio Ingo Isaac Ismael Ivan Iván Jack Jacob Jacques Jaime Jakob James Jamie Jan Jannik Jason Javier Jeff Jeffrey Jens Jeremy
Jérôme Jerry Jesse Jesús Jim Jimmy Joachim Joaquín Jochen Joe Joel Joël Johann Johannes John Johnny Jon Jonas Jonathan Jordan Jordi Jörg Jorge
José Jose Josef Joseph Joshua Juan Julian Julián Julien Julio Jürgen Justin Kai Karl Karsten Keith Kenneth Kevin Klaus Konrad Konstantin Kurt
Kyle Larry Lars Laurent Lawrence Leo León Leon Léon Leonard Leonardo Leonhard Leroy Lewis Liam Loïc Lorenzo Lothar Louis Luc Luca Lucas Lucien
Ludovic Ludwig Luis Lukas Lutz Malcolm Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Markus Martin Martín Marvin Mateo Mathias Mathieu
Mats Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Michael Michel Miguel Mike Mohamed Mohammed Moritz Nathan Nathaniel Neil
Nicholas Nicolas Nicolás Niklas Nikolaus Nils Noah Noël Norbert Norman Olaf Oliver Olivier Omar Oscar Óscar Oswald Otto Pablo Pascal Patrice Patrick
Paul Pedro Peter Philip Philipp Philippe Phillip Pierre Quentin Rafael Raimund Rainer Ralf Ralph Ramón Randy Raphaël Raúl Raymond Reiner Reinhard
Reinhold Rémi René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Roman Romain Ronald Ronny Rubén Rüdiger Rudolf Russell Ryan Salvador
Sam Samuel Santiago Scott Sean Sebastian Sebastián Sébastien Serge Sergio Siegfried Simon Simón Stanley Stefan Stéphane Stephan Stephen Steve
Steven Stuart Sven Sylvain Terry Théo Theodor Theodore Thibault Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tony Torsten Travis
Tristan Tyler Udo Ulf Ulrich Uwe Valentin Vicente Victor Víctor Vincent Volker Walter Wayne Werner Wilfried Wilhelm William Winfried Wolfgang
Xavier Yann Yannick Yves Zachary
""".split()
