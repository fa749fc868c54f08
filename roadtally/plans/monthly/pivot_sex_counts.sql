-- uses: child_figures
SELECT num_acc, men AS nb_hommes, women AS nb_femmes, persons - men - women AS nb_autres
FROM child_figures
WHERE num_acc IS NOT NULL AND persons IS NOT NULL
